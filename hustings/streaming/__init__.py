"""Structured Streaming jobs that update tables, snapshots and logs as posts arrive."""
