"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame functions; ``jobs`` applies them to stored tables.
Documents have ``doc_id`` and ``text`` columns, and rows that share a ``doc_id`` are duplicates.
Nothing else in the library depends on this package.
"""
