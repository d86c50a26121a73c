"""Streaming jobs for sessionization and new user detection."""
