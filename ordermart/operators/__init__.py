"""DataFrame transformations for cleaning, profiling and data quality checks, and their building blocks."""
