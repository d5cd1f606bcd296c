"""Data sources and sinks: datasets, directories, tables, topics and streams."""
