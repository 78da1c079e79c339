"""Column expressions shared by the operators: row comparisons and the strict CSV format."""
