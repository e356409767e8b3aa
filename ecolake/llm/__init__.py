"""Preparing text and embeddings for training language models.

One module per operator; ``queries`` applies each to the landed tables.
"""
