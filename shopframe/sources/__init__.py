"""Readers and writers: the parquet tables, catalogue CSV exports and CSV output."""
