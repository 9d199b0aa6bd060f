"""Structured Streaming jobs and the exactly-once result tables they commit to."""
