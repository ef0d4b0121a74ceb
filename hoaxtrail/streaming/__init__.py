"""Structured Streaming jobs that keep the post tables current."""
