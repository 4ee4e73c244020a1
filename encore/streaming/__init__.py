"""Structured Streaming jobs over delivered lines arriving in a landing folder."""
