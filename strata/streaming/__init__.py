"""Incremental variants: Structured Streaming over landed loads, and per-load merges."""
