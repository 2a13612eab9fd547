"""Passage deduplication, near-duplicate detection and document fingerprinting."""
