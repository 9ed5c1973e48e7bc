"""Shared utilities for the training-data operators: partitioning, batching and task-level array helpers."""
