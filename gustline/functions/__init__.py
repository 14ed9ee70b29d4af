"""Column expressions used across the jobs. All run inside the JVM."""
