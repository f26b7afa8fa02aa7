"""Queries on IP address blocks, countries and sales by country."""
