"""Operators for preparing text corpora: filtering, deduplication, extraction and formatting."""
