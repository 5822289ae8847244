"""Operators for preparing large text corpora as language-model training data."""
