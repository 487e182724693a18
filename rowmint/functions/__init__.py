"""Spark SQL expression builders for random draws, generated values, options and file layouts.

These functions take and return SQL strings. A table of generated columns has thousands of expression nodes, and
a SQL string reaches the JVM in one call, whereas the Column API would need several calls per node.
"""
