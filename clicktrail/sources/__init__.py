"""Data sources and sinks: topics, user files and stored tables."""
