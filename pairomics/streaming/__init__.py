"""Incrementally update results with Structured Streaming as measurements and reports arrive."""
