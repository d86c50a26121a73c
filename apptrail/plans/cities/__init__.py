"""Jobs that analyze app usage by city."""
