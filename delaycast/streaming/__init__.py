"""Structured Streaming jobs over landing files and the take-off feed."""
