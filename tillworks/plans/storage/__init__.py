"""Queries that load and maintain the stored purchases."""
