"""Passage-level deduplication and near-duplicate document removal."""
