"""Structured Streaming jobs over arriving applications and score requests."""
