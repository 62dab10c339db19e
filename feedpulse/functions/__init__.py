"""Column expressions shared by the operators: time arithmetic, text and JSON."""
