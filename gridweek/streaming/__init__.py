"""Structured Streaming jobs over the observation and publication streams."""
