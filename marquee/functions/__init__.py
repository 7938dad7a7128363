"""Column expressions and the small Arrow-batched helpers for page parsing and matching."""
