"""Corpus preparation for language-model training: deduplication, filtering, extraction, mixing."""
