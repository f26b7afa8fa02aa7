"""Structured Streaming jobs over the live feed; each resumes from its checkpoint."""
