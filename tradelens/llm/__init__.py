"""Operators for preparing language-model training data from a documents table.

Every operator takes and returns DataFrames and works on whole tables: scoring
(toxicity, quality, language model), near-duplicate removal (lines, SimHash,
phrase fingerprints), personal-data surrogates, nearest neighbours, source
mixing and sequence packing. ``queries`` applies them to the tables of a folder.
"""
