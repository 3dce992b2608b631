"""Column expressions: uncertainty scores, distances and seeded randomness."""
