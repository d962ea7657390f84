"""Column expressions using built-in Spark functions. None of them raises on malformed strings."""
