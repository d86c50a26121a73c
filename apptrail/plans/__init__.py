"""Batch jobs, grouped by domain.

Each job is a function that takes DataFrames. A companion ``(spark, data_dir)`` entry point runs
it on the tables stored under ``data_dir``. Most jobs also have a ``.sql`` file containing an
equivalent reference query for the tests.
"""
