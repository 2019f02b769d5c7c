"""Column expressions shared by the operators: text rendering, rounding, scopes."""
