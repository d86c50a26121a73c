"""Parsing raw messages into typed tables and handling invalid records."""
