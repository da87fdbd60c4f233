"""DataFrame transformations for ranks, graph structure and run statistics."""
