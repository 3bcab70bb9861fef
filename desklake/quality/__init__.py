"""Data quality checks and load monitoring reports."""
