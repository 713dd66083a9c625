"""Column expressions and distributed order statistics used by the operators."""
