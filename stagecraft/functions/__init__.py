"""Column expressions: dates, business days, numbers, and scalar UDFs."""
