"""Purchase analytics on Spark: process a raw text feed into tables, reports and a database."""

__version__ = "0.1.0"
