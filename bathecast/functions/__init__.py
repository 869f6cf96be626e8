"""Column functions. All are native expressions, and bad input gives null rather than an error."""
