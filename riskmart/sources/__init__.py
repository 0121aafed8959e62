"""Data sources and sinks: the warehouse directory, CSV files and the shared workspace."""
