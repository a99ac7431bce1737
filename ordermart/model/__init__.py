"""The star schema, the measures defined on it, and their evaluation under slicers."""
