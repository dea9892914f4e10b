"""Preparing text corpora for training language models: filters, de-duplication, encoding, search."""
