"""Structured Streaming loads that handle late, out-of-order and duplicate rows."""
