"""Shared utilities for corpus operators: tokenization, fingerprinting, batching and scratch tables."""
