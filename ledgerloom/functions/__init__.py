"""Column functions built from native Spark expressions.

Each takes a column name or any Spark SQL expression and returns a ``Column``. None of them depends on
the session time zone or raises on malformed strings.
"""
