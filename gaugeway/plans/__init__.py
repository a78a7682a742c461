"""Spark execution helpers for result reuse, lineage truncation, size checks and concurrency."""
