"""Evaluate candidate lists and model outputs, and convert scores into final rankings."""
