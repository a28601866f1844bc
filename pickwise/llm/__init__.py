"""Preparation of training text: deduplication, filtering, mixing, tokens and search."""
