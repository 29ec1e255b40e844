"""End-to-end Structured Streaming jobs, each safe to stop and restart from its checkpoint."""
