"""Structured Streaming jobs: continuous landing, clean-trade maintenance
and event-time candles.  Sources are file streams; every query keeps its
offsets in a checkpoint, so a restart resumes where it stopped."""
