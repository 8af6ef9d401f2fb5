"""Structured Streaming jobs that resume from checkpoints and write each batch idempotently."""
