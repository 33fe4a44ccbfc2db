"""Batch jobs that read stored tables, apply operators and write or return the results."""
