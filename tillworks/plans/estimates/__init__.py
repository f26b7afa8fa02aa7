"""Approximate queries based on sketches and samples."""
