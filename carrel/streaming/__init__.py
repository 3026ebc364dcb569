"""Structured Streaming jobs that incrementally update tables from a feed."""
