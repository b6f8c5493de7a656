"""Idempotent batch jobs that chain operators and write their tables to a ``JobOutput``."""
