"""Column expressions for the feed's data formats, all evaluated in the JVM."""
