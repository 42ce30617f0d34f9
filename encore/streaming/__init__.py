"""Structured Streaming jobs over the partitioned play message feed."""
