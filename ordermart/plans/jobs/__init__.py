"""Queries that run the jobs for loading, publishing and updating persisted tables."""
