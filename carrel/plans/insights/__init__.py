"""Recommendation, reader network analysis and machine learning jobs."""
