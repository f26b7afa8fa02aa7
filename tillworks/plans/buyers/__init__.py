"""Buyer behaviour queries."""
