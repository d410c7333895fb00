"""Load, clean, report on and forecast drug sales with Apache Spark."""

__version__ = "0.1.0"
