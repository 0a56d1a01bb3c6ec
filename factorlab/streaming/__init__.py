"""Structured Streaming jobs that keep the study tables current as exports arrive."""
