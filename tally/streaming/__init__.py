"""Structured Streaming running totals and restartable incremental jobs."""
