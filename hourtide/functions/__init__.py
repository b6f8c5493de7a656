"""Column expressions composed of Spark's built-in functions. All run in the JVM."""
