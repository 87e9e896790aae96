"""Distributed training of classifiers that distinguish pre-seizure chunks from seizure-free ones."""
