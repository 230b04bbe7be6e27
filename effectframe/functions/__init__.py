"""Column expressions: record parsing, derived features and error metrics."""
