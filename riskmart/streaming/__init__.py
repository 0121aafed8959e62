"""Structured Streaming jobs. Progress is committed atomically with the output for exactly-once semantics."""
