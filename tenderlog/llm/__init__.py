"""Operators that prepare training text: cleaning, deduplication, mixing, tokens and packing."""
