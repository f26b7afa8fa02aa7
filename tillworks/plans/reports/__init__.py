"""Recurring reports and their export."""
