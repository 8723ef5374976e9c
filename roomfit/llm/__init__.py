"""Operators for preparing text corpora at scale: filtering, deduplication, mixing, token work and search."""
