"""Spark jobs for mobile-app logs: counters, a raw archive, typed tables and reports."""
