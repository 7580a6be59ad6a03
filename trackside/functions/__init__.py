"""Column expressions built from Spark functions: UTC calendar parts of timestamps."""
