"""Domain-agnostic DataFrame operators. All column names are passed as parameters."""
