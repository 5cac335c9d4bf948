"""Declared tables in the catalog, their storage layout, and SQL statements over them."""
