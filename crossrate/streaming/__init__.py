"""Structured Streaming versions of the profile and review-extraction jobs."""
