"""Column expressions shared by the operators: JSON checks, clocks, CSV fields, encodings."""
