"""Corpus preparation for language-model training: filters, deduplication, scoring and packing."""
