"""Storage for job output: scratch space, catalog tables, exports and persisted results."""
