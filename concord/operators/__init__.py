"""DataFrame operators the checks are assembled from: column pairing, key profiles,
alignment, sorted positions and order-independent fingerprints."""
