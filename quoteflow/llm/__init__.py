"""Preparing text corpora for language-model training: search, scans, filters, scores, packing.

Every operator takes and returns DataFrames; ``queries`` applies each to whole tables.
Nothing else in the library imports this subpackage.
"""
