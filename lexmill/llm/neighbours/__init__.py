"""Approximate nearest-neighbour search over embeddings."""
