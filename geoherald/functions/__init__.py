"""Column expressions and the vectorised helpers used by the geometry UDFs."""
