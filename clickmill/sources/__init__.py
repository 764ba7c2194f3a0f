"""Readers and writers for CSV exports, the message log and the Parquet layers."""
