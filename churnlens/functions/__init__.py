"""Column-level rules: each function takes and returns Columns and runs inside the JVM."""
