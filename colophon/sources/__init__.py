"""Read input tables, publish output tables and persist intermediate results."""
