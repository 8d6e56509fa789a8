"""Structured Streaming jobs. Each processes the data added since its last run, then stops."""
