"""Column expressions for text cleaning, dates, phone numbers, JSON values and run paths."""
