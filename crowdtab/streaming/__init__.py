"""Structured Streaming jobs over the message log. All jobs keep late data and resume from a checkpoint."""
