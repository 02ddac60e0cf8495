"""Table sources and sinks: versioned directories, append-only feeds and databases."""
