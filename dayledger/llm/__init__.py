"""Operators that prepare text, embeddings and token sequences for language-model training."""
