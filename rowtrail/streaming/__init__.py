"""Structured Streaming jobs over capture cells."""
