"""Structured Streaming jobs: the cleanse job, running totals, de-duplication."""
