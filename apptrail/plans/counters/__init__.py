"""Batch recounts of the city counters and maintenance of the counter store."""
