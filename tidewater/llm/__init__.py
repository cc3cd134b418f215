"""Preparation of text corpora for language-model training: quality rules, near-duplicates,
benchmark overlap, language, secrets, personal data, page text, token ids and vector search."""
