"""Column expressions and ordered-scan building blocks, all JVM-side."""
