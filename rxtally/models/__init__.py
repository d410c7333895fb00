"""Models fitted on sales data: stable outlier thresholds, demand factors, tiers, forecasts and staffing proposals.

Every pass over the data is a Spark aggregation, and only a few model parameters are collected between passes.
"""
