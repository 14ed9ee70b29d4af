"""Structured Streaming jobs: topic -> decode -> keyed table, with durable checkpoints."""
