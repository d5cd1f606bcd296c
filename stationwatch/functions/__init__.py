"""Column expressions that take column names, run in the JVM and work in both batch and streaming."""
