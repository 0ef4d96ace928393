"""Column expressions. All are built from native Spark functions, so they run inside the JVM."""
