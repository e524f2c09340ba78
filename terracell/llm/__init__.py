"""Preparation of text corpora for language-model training: scoring, cleaning, deduplication, mixing, packing.

Every operator takes DataFrames and its parameters; ``jobs`` holds the ready-made jobs over a folder of
tables. Nothing else in the library depends on this package.
"""
