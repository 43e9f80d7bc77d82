"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output path, where it stores its tables and checkpoint.
Restarting a job with the same path resumes it with exactly-once semantics.
"""
