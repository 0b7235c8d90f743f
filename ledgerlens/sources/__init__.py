"""Readers for tables, delimited ranking files, JSON envelopes, topics and databases."""
