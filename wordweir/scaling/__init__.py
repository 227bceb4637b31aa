"""Skew-resistant join and ordering utilities."""
