"""DataFrame-to-DataFrame operators of the fraud-scoring loop."""
