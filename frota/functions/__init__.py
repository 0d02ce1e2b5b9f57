"""Column expressions: text normalisation, pt-BR parsing, metrics, similarity."""
