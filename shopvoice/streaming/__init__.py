"""Structured Streaming jobs that incrementally update catalog tables."""
