"""Structured Streaming jobs. All resume from checkpoints and accept late data."""
