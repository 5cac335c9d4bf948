"""Spark SQL expression strings for splitting, validating and casting delimited text.

All expressions use only built-in functions, so records never leave the JVM.
"""
