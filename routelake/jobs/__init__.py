"""Batch jobs that read input, apply operators and write tables."""
