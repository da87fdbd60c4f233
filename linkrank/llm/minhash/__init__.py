"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification."""
