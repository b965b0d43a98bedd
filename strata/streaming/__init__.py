"""Structured Streaming jobs over landed sales deliveries."""
