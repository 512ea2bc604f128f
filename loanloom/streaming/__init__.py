"""Structured Streaming jobs. Each restarts from its checkpoint without data loss or duplicates."""
