"""The seven standard analytics queries."""
