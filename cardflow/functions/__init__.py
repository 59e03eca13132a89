"""Column expressions: JSON decoding and event-time arithmetic."""
