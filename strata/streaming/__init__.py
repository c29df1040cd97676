"""Structured Streaming jobs: sales and customer extracts processed as they arrive."""
