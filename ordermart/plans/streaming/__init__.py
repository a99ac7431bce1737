"""Queries that run the streaming jobs."""
