"""Structured Streaming jobs, their lifecycle (start, stop, resume) and their sinks."""
