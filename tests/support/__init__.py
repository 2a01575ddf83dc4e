"""Test helpers: synthetic tables, pure-Python reference implementations of the formats, and assertions."""
