"""Preparation of text corpora for training language models: filters,
deduplication, decontamination, tokenising, personal data and chat format."""
