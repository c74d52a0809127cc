"""Operators that prepare text for training language models: de-duplication, scoring, mixing, packing."""
