"""DataFrame transformations. Each processes all symbols at once and is independent of storage paths."""
