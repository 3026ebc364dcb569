"""Table schemas and utilities for reading and publishing tables."""
