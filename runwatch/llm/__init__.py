"""Prepare text corpora for training: cleaning, deduplication, decontamination, mixing and sharding.

The operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Null text is
treated as empty, and long texts are never truncated. Each operator documents how it handles null or
duplicate ids. Columns that an operator does not reference never affect its behaviour.
"""
