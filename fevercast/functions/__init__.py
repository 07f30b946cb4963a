"""Column expressions. All of them are evaluated in the JVM."""
