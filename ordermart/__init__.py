"""Marketplace analytics on Spark: from raw exports to a star schema, measures and dashboard data."""

__version__ = "0.2.0"
