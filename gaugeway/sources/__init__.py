"""Batch and streaming readers for Parquet tables, CSV files and raw text lines."""
