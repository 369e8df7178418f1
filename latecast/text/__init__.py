"""Text features from review comments: embed each distinct text once, then reduce dimensionality with SVD."""
