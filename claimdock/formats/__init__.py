"""Per-file parsing helpers that are built on the standard library and run inside Spark tasks."""
