"""Counting, sampling and scoring for the hierarchical Pitman-Yor language model."""
