"""Column expressions: all JVM-side Spark SQL, usable inside whole-stage code generation."""
