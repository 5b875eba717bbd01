"""Operators for preparing language-model training data: counting, cleaning, mixing, packing."""
