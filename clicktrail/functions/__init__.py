"""Column expressions for timestamps, JSON payloads and CSV fields."""
