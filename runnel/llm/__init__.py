"""Operators for preparing language-model training data: filters, archives, tokens,
mixing, classifiers, near-duplicate search and text extraction.

Each module holds one operator with its general interface, plus a thin query function
of (spark, base folder) that applies it to the landed tables.
"""
