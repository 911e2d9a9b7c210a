"""Structured Streaming jobs over arriving telemetry."""
