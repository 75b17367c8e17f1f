"""Structured Streaming jobs that keep listing tables current as drops arrive."""
