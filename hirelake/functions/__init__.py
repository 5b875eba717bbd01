"""Column expressions shared by the operators: timestamps, text and JSON record values."""
