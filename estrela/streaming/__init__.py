"""Structured Streaming jobs that keep per-order state current as feed batches land."""
