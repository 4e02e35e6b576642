"""Preparation of language-model training corpora: extraction, scans, deduplication, mixing, packing.

Each module holds one operator on DataFrames; `jobs` applies them to stored tables.
"""
