"""Sinks: Parquet tables with atomic append, merge and overwrite."""
