"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""
