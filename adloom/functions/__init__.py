"""Column expressions for parsing loosely typed strings in ad reporting data."""
