"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package.
"""
