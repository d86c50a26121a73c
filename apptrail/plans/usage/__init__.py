"""App usage by time of day and duration."""
