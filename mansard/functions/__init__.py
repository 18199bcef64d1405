"""Column expressions for parsing raw values, dates, coordinates and addresses."""
