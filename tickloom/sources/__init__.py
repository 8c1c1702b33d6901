"""Table schemas, message formats and table storage."""
