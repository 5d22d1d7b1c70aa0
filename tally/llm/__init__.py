"""Operators for preparing language-model training data: archives, deduplication, scoring, tokenizing."""
