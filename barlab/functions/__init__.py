"""Column expressions shared by the operators: time handling, prices, results."""
