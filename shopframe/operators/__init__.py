"""DataFrame operators: each takes a DataFrame (and parameters) and returns one.

Operators build lazy plans from Spark's built-in expressions only, so
Catalyst can push filters into the scan, prune columns and fuse steps.
"""
