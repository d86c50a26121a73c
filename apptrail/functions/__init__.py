"""Column expressions shared by the jobs. All of them run inside the JVM.

Like Spark's built-in functions, they take column names. Most are written as one SQL expression,
which needs only one Py4J call and keeps micro-batch planning time low.
"""
