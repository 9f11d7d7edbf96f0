"""Operators that prepare text corpora: quality, duplicates, contamination, tokens, licences, URLs."""
