"""Structured Streaming jobs that update tables incrementally as deliveries arrive."""
