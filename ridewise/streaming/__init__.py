"""Structured Streaming jobs over the trip feed and the table merges they share."""
