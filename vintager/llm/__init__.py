"""Preparing text and embedding corpora for language-model training: filtering, deduplication, redaction, packing."""
