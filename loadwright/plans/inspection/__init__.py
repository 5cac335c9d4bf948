"""Dry runs over landed files that report what a load would do without modifying any tables."""
