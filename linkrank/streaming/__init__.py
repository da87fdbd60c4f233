"""Structured Streaming jobs that process incoming link files, link changes and timer files."""
