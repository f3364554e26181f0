"""Column expressions based on Spark built-in functions, and conversions for Arrow batches."""
