"""Structured Streaming queries over the message feed and the history."""
