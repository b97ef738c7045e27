"""Readers for the inputs: Parquet tables, the JSON feed, CSV exports and score sheets."""
