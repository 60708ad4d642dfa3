"""Preparation of text corpora for training language models.

Each module holds one operation as functions on DataFrames, plus a ``query_*``
function of (spark, tables_dir) that applies it to whole tables: near-duplicate
documents and lines, token counts, personal data, near-duplicate vectors,
benchmark contamination, toxicity, source mixing, web archives and language
identification.
"""
