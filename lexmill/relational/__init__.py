"""Skew-resistant join and ranking utilities, independent of any text processing."""
