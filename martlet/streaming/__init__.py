"""Structured Streaming jobs: loading batches as they arrive, deduplicating payments."""
