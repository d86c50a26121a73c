"""Errors by release, page, user and stack trace."""
