"""Preparation of text corpora for language-model training: quality rules,
duplicate removal, personal data, language, tokens, packing and sharding."""
