"""Jobs that size, audit, compact and replay the raw archive."""
