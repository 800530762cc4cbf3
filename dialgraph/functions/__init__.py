"""Column expressions for phone numbers, text, times and JSON."""
