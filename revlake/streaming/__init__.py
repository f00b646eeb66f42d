"""Structured Streaming: keep silver, daily metrics and quality counts current as feed files land."""
