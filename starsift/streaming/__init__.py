"""Structured Streaming jobs.

Each job takes a source, an output directory and a checkpoint directory, and returns its stored
result. When restarted with the same directories, it resumes with exactly-once semantics.
"""
