"""Readers and writers: topic records, catalog tables and input tables."""
