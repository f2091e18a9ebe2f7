"""Column functions for parsing product card text, using only built-in expressions (no UDFs)."""
