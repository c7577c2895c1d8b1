"""Preparation of text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a store's tables.
"""
