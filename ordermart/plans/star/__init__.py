"""Dimension and fact table queries."""
