"""Structured Streaming jobs over the order, item, product and file feeds."""
