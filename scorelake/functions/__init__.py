"""Column expressions that run natively in the JVM and work in both batch and streaming jobs."""
