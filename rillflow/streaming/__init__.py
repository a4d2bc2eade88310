"""Structured Streaming forms of the jobs and their keyed state."""
