"""Preparation of text and vectors for training language models: filtering, deduplication, mixing,
tokenisation, archives and vector search over whole corpora."""
