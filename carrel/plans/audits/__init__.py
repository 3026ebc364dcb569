"""Read-only data quality checks."""
