"""Queries on products, prices and trends."""
