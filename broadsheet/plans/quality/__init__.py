"""Data quality checks and profiling before training."""
