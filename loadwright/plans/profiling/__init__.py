"""Data quality checks for the loaded tables, which do not enforce key constraints."""
