"""Column expressions for text and loosely typed JSON."""
