"""Preparing text corpora for training: duplicates, language, safety, licences, personal data, packing."""
