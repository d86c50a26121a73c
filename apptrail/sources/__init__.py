"""Readers for the log topic, the raw archive and the stored tables."""
