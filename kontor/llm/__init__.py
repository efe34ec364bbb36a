"""Preparing text and vectors for language-model training: deduplication,
fingerprints, toxicity and secret scans, source mixing, packing, token files."""
