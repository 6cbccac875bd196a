"""Structured Streaming versions of the page-driven jobs."""
