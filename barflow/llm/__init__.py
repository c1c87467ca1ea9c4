"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` (string) columns. They read only the
columns they specify, so the input may contain additional columns with any name.
"""
