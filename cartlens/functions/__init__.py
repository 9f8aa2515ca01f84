"""Column expressions and executor-side numeric helpers shared by the operators."""
