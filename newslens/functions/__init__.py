"""Column expressions. All use only built-in Spark functions and work in batch and streaming."""
