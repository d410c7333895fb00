"""Profiling, cleaning and validation of sales."""
