"""Preparing text corpora for language-model training: filter, deduplicate, mix, pack and store."""
