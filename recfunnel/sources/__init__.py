"""Data sources and sinks: directories, topics, databases and versioned tables."""
