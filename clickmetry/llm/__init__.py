"""Corpus jobs for language-model training data: filtering, deduplication, extraction, packing."""
