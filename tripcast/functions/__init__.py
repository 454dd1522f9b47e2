"""Column expressions for timestamps, numbers, JSON fields, trip features and formatting."""
