"""Structured Streaming versions of the incremental sync."""
