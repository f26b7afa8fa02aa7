"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries never modify their input. Those that write data use a new directory under
``spark.checkpoint.dir`` and return the data read back from it, so they double as a dry run and usage
example of the underlying job. Queries with an exact result have a DuckDB reference implementation
in an adjacent ``.sql`` file of the same name, and the tests compare the two.
"""
