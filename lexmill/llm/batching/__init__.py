"""Source mixing and sequence packing for building training batches from a cleaned corpus."""
