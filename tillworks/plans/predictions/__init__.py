"""Queries backed by machine learning models."""
