"""Preparation of text corpora for training language models: duplicates, private data, scoring, tokens and packing."""
