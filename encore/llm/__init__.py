"""Preparation of text corpora for language models: cleaning, deduplication, scoring, packaging."""
