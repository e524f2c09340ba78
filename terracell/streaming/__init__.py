"""Structured Streaming loaders: landed files are read as they arrive, with progress in durable checkpoints.

Every sink write is idempotent per micro-batch (it overwrites that batch's own output), so a batch replayed
after a restart replaces its earlier partial output instead of repeating it.
"""
