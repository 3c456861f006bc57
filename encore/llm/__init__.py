"""Operators that clean, deduplicate, tokenize and pack text and vectors for model training."""
