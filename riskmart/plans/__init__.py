"""Named queries. Each takes a Spark session and a data directory and returns a DataFrame.

Queries run the operators, jobs and streams with fixed settings. The data directory is read-only: a query that
writes uses a branch of the warehouse in the session's shared directory.
"""
