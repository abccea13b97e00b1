"""Structured Streaming jobs: ingest, store fan-out, live results, refresh and watermarked counts."""
