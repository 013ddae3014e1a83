"""Long-running Structured Streaming jobs.

Each job is a class that can be started on any stream with the expected schema, and has an entry
point ``(spark, data_dir)`` that replays a stored table through it.
"""
