"""Column expressions and small array helpers. None of them trigger a Spark job."""
