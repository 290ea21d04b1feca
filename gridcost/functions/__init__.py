"""Column builders: pure expressions that run inside Spark's generated code."""
