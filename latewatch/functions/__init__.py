"""Column expressions: cleaning, strict parsing, delay arithmetic and risk levels."""
