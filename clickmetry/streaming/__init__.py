"""Structured Streaming jobs that keep derived tables current as the log arrives."""
