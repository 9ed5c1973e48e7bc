"""Execution tuning helpers for checkpointing, parallelism and data skew."""
