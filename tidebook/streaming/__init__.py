"""Structured Streaming jobs that incrementally update tables from a landing zone."""
