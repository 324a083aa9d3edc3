"""Column expressions: dates, text clean-up and the status rules."""
