"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. A word is
a maximal run of characters other than space and the ASCII control characters from tab to carriage return.
"""
