"""Queries that partition, parse and validate the raw feed."""
