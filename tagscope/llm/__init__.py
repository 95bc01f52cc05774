"""Preparing text corpora and embeddings for model training: de-duplication, language, secrets, mixing,
sharding, packing and vector search.

Every module holds one operator on DataFrames and one job that applies it to a table of a folder.  Nothing
outside this subpackage imports it.
"""
