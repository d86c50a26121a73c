"""Writers that can be interrupted and retried without losing or duplicating rows."""
