"""Batch jobs that write to a warehouse. Each commits its output as a single load, so it is safe to rerun."""
