"""Structured Streaming jobs.

Each job reads an input table's files as they arrive, stores its checkpoint and tables under `output`, and
returns the stored result when the stream ends. When restarted with the same `output`, it resumes from the
checkpoint and processes the input exactly once.
"""
