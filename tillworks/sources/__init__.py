"""Readers and writers for input tables, daily partition directories, stored tables, the catalog and JDBC."""
