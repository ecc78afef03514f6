"""Preparation of language-model training data: search, deduplication, filtering, scoring, mixing and formatting."""
