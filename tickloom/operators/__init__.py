"""DataFrame-to-DataFrame operators that are independent of how their input is stored."""
