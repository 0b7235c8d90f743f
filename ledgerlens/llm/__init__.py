"""Training-data preparation: language detection, deduplication, quality rules, tokenising, packing and sharding of document tables.

A document table has ``doc_id`` and ``text``; other columns pass through untouched. Words
are runs of characters other than space and the ASCII controls tab to carriage return.
"""
