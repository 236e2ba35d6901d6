"""Structured Streaming over the flow message stream."""
