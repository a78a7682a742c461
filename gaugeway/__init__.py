"""Pump monitoring, route graphs, movie ratings, flight delays and text corpora on PySpark."""

__version__ = "0.1.0"
