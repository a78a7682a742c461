"""Batch and streaming pump fleet monitoring: pressure alerts, statistics and maintenance.

Pump IDs (``resid``) and date strings are compared exactly, without trimming or case folding,
so a misspelled ID is reported as an unknown pump rather than matched by guesswork.
"""
