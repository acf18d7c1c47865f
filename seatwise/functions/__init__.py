"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""
