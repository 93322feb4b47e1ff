"""Structured Streaming jobs: the counting service, its taps and sinks, and topic replays."""
