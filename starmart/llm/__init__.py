"""Preparing language-model training data: search, classify, filter, deduplicate, tokenise and pack."""
