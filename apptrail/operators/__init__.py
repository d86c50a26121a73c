"""Reusable DataFrame transformations that stay balanced under heavy key skew."""
