"""Structured Streaming query runners and exactly-once table sinks."""
