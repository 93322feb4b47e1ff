"""Column expressions: JSON text, event time and type folding."""
