"""Streaming jobs that keep tables up to date with source changes."""
