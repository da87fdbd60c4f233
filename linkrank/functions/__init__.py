"""Column expressions for page names, number parsing and timestamps."""
