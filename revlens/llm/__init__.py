"""Operators that prepare large text and embedding collections for model training."""
