"""Structured Streaming jobs that incrementally update alerts, signals and tables."""
