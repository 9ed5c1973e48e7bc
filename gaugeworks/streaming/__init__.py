"""Structured Streaming jobs. Each takes a streaming DataFrame from any source, and a run."""
