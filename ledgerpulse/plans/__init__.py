"""Idempotent batch jobs that read stored input, chain operators and write the results."""
