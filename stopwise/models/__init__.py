"""Models trained on the stored tables. Per-id parameters are stored in Spark tables."""
