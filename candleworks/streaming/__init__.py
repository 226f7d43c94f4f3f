"""Structured Streaming jobs. Each takes a streaming DataFrame and a `Store`, and returns the started query.

By default, a job processes all available data and stops; pass `every="1 minute"` to keep it running. Restarting it with
the same store resumes from its checkpoint, and replaying a micro-batch after a crash is idempotent.
"""
