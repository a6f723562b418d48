"""Column expressions for dates, numbers, money and text, using only Spark built-in functions."""
