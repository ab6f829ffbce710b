"""Structured Streaming jobs and the readers of the tables they keep current."""
