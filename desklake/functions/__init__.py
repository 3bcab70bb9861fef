"""Column expressions for JSON, type conversion and time."""
