"""Approximate nearest neighbour (ANN) search over embeddings."""
