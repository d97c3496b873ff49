"""Column expressions for raw text, money and the retail calendar."""
