"""Preparing text corpora for language-model training: filtering, de-duplication, extraction, mixing and packing.

Every operator takes DataFrames and returns DataFrames.  A corpus is a table of
documents with at least ``doc_id`` and ``text``; other columns pass through untouched.
"""
