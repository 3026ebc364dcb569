"""Circulation desk jobs."""
