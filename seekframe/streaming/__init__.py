"""Structured Streaming jobs that keep search tables current."""
