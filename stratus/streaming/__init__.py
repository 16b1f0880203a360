"""Structured Streaming jobs: incremental loads, continuous raw landing, live summaries."""
