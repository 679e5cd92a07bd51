"""DataFrame transformations. None write final output; a few persist intermediate tables."""
