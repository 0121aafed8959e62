"""Scalar expression helpers.

Most take and return Spark SQL expression strings, which compose easily and reach the JVM in a single call.
Only column names and library constants are interpolated; operators bind values from users or from the data
as literals.
"""
