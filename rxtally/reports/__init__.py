"""Business reports over a sales table.

Strings are compared exactly and null is a valid grouping key. Every report aggregates the sales first, so windows and
sorts run on aggregates rather than individual sales.
"""
