"""Structured Streaming variants of the registry jobs."""
