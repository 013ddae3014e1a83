"""Column expressions for log lines, fields and timestamps. None requires a Python worker."""
