"""Column expressions for cells, periods and text."""
