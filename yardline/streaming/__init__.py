"""Structured Streaming jobs: continuous cleaning and continuous star loading."""
