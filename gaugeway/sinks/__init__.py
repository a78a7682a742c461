"""Sinks for job output directories and incrementally updated tables."""
