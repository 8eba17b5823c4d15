"""Column-level functions: pure expressions on built-in Spark functions only."""
