"""Table sources and sinks: folders, the versioned store and databases."""
