"""Column expressions. Each one runs row by row inside the JVM and needs no shuffle."""
