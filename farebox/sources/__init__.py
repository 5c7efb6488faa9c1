"""Readers: Parquet tables, raw CSV lines and files, JSON payloads, topics, databases."""
