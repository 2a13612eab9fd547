"""Expressions, joins and Arrow helpers shared across operators."""
