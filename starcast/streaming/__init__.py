"""Structured Streaming jobs that process input lines incrementally."""
