"""Training, registering and serving direction classifiers."""
