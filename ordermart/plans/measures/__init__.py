"""Breakdowns and trends of the report measures."""
