"""Column expressions for text, HTML, JSON, typed values and metrics."""
