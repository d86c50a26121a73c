"""Live error monitoring."""
