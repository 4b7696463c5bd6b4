"""Structured Streaming forms of the continuous jobs: sign-in throttle, live revenue, request log."""
