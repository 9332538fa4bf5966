"""Streaming jobs that process all available input, stop, and resume from a checkpoint next run."""
