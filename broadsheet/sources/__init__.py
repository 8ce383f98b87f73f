"""Readers and writers: file formats and restart-safe tables."""
