"""Batch jobs that write to a `Store`. Each is idempotent and safe to rerun after a failure."""
