"""Column expressions for numbers, names, delimited lines and text. All of them run inside the JVM."""
