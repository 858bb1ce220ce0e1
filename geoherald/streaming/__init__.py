"""Restartable Structured Streaming services."""
