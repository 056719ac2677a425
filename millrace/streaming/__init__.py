"""Structured Streaming: JSON messages and restartable queries with exactly-once semantics."""
