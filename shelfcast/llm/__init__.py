"""Operators for preparing large text corpora: deduplication, language ID, archives, tokens and packing."""
