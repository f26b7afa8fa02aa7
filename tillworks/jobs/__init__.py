"""Batch jobs that write or modify data at caller-supplied paths."""
