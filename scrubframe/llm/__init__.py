"""Preparing text for language-model training: cleaning, deduplicating, scoring, encoding and packing."""
