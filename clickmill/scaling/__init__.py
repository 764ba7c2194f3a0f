"""Utilities for processing skewed data.

A single bot account, best-selling product or redelivered event can make up a third of a table.
Aggregations handle this with map-side combining; joins, ordered scans and pair counts need these helpers.
"""
