"""Preparation of text corpora for language-model training: dedup, cleaning, counting, mixing."""
