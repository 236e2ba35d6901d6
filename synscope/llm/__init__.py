"""Operators that prepare text corpora and embeddings for model training.

``jobs`` holds the whole jobs over a folder of tables; each other module holds
one operator, or a helper that several share.
"""
