"""Structured Streaming jobs that keep current-state tables from append-only feeds."""
