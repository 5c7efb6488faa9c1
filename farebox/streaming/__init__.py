"""Structured Streaming jobs over JSON topics: decoding, copies, windows and sessions."""
