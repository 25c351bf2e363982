"""Readers and writers for input tables, CSV archives, feed pages, checkpoints and job outputs."""
