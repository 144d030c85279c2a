"""Preparation of text corpora for language-model training: filters, deduplication, privacy, mixing, packing."""
