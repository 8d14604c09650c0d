"""DataFrame transformations, independent of storage paths for reuse in batch and streaming jobs."""
