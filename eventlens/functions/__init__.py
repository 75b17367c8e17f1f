"""Column expressions: start-time parsing, location and title cleaning, labels."""
