"""Column expressions. All are built from Spark functions and evaluated in the JVM."""
