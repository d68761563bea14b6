"""Column expressions and small per-batch kernels; nothing here triggers a Spark job."""
