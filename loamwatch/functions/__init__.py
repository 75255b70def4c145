"""Column expressions for row-level rules, formulas and conversions."""
