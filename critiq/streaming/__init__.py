"""Structured Streaming jobs over the review record stream."""
