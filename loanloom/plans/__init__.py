"""Batch jobs. Each reads its inputs, composes operators and writes its results."""
