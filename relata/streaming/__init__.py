"""Structured Streaming jobs over report deliveries."""
