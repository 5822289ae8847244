"""Column expressions: scalar logic written with built-in Spark functions."""
