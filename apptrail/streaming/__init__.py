"""Structured Streaming jobs over the log topic.

Each job has a ``start_*`` function that takes its settings and returns the running query, and a
function taking ``(spark, data_dir)`` that processes all messages stored under ``data_dir`` and
returns the job's output.
"""
