"""Operators that prepare text, pages and embeddings as model training data."""
