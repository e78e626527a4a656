"""Data sources and sinks: topics, directories and stored tables."""
