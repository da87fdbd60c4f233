"""Readers and writers for link files, rank files, the result store and updatable tables."""
