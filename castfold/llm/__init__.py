"""Operators for preparing text corpora: cleaning, deduplication, screening and packing.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to
a folder of tables.
"""
