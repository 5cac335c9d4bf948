"""Exports of tables and their changes as delimited text."""
