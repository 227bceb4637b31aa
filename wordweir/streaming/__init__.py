"""Structured Streaming services with results independent of batching, ordering and restarts."""
