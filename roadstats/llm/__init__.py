"""Preparing text for language-model training: deduplication, filters, tokens, packing."""
