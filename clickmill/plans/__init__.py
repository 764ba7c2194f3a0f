"""Batch jobs that read and write tables, and the daily pipeline that orchestrates them."""
