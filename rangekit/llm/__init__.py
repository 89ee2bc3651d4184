"""Operators that prepare text corpora for training language models.

Each module holds one operator over whole DataFrames; ``queries`` runs every
operator over a folder of tables.
"""
