"""Column expressions composed of Spark built-in functions. Each takes column names and triggers no Spark job."""
