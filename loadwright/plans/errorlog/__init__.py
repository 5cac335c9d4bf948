"""Reports on the log of rejected records."""
