"""Column expressions shared by the jobs. Every function returns a ``Column`` evaluated in the JVM."""
