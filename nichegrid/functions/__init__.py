"""Scalar functions built from native Spark expressions.

Each takes column names or SQL expression strings and returns a ``Column``.
"""
