"""Column expressions that take and return Spark columns and run inside the JVM."""
