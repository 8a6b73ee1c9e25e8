"""Column expressions for records and stored strings. All of them run inside the JVM."""
