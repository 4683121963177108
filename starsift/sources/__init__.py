"""Schemas, readers, writers, report formats and versioned tables."""
