"""Structured Streaming jobs that incrementally update the click log, article counts and recent histories."""
