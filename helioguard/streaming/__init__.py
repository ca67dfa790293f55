"""Structured Streaming jobs and their restart-safe sinks."""
