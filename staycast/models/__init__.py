"""Classifier training, comparison, explanation and persistence.

All modules operate on examples: the rows returned by ``operators.features.to_examples``.
"""
