"""Column expressions. Nothing here shuffles, starts a job or leaves the JVM."""
