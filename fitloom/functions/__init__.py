"""Column expressions: text repair, row arithmetic and evaluation metrics."""
