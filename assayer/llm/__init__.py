"""Preparing text for training: de-duplication, filtering, search and encoding."""
