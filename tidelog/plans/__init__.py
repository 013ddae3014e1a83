"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations and ``JOBS``, a list of ``(spark, data_dir)`` entry
points that apply them to the tables in a data directory. Jobs that write tables also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
