"""Queries that produce the cleaned tables."""
