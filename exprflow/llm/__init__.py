"""Operators for preparing language-model training data: scoring, filtering, de-duplication, mixing, encoding."""
