"""Operators that clean, deduplicate and measure text corpora for language-model training."""
