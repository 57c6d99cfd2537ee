"""Column expressions shared by the operators; all evaluate inside the JVM."""
