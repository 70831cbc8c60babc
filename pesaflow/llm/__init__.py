"""Preparing text corpora for training language models: filters, deduplication, archives, tokenizing."""
