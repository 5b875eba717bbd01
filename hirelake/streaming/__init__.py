"""Structured Streaming jobs: the continuously applied insert log."""
