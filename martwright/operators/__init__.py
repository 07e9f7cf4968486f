"""Domain-agnostic DataFrame operators, parameterized by column name."""
