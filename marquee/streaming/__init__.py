"""Structured Streaming jobs that keep snapshots, history and page details current."""
