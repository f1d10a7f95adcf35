"""Column expressions shared by the operators: names, times, quantiles."""
