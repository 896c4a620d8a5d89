"""Structured Streaming jobs over a folder where saved match pages arrive."""
