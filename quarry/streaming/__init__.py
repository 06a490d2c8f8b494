"""Structured Streaming jobs and the replay-safe keyed table they write into."""
