"""Structured Streaming jobs over CSV deliveries and the order-entry feed.

No job uses a watermark, because late data must never be dropped. Each job stores its checkpoint and tables in one
folder and commits by micro-batch ID, so a restart neither loses nor duplicates input.
"""
