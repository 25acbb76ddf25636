"""Structured Streaming jobs that incrementally update tables as raw data arrives."""
