"""Queries that produce the dashboard datasets."""
