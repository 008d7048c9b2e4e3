"""Corpus preparation for language model training: archives, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package.
"""
