"""Short exploratory queries over a dataset directory, run on the raw rows without deduplication.

Each takes `(spark, data_dir)`, is built around one operator, and can serve as a starting point for custom analysis.
"""
