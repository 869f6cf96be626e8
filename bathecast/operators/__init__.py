"""Domain-independent DataFrame operators, parameterized by key, time and value columns."""
