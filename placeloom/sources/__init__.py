"""Readers for Parquet tables, map extracts, the wiki dump and gazetteer archives."""
