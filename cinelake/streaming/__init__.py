"""Structured Streaming jobs over arriving list entries, exports and details documents."""
