"""Routine table maintenance jobs."""
