"""Batch entry points: each reads input paths, runs operators, writes output and returns its result.

Rerunning a job overwrites its output.
"""
