"""Business reports built on the star schema or the clean tables."""
