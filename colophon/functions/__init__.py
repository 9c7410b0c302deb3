"""Column expressions for bibliography fields."""
