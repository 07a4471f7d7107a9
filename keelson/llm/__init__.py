"""Preparation of text corpora for language-model training: duplicates, quality filters, mixing, tokens.

Each module holds one operator that takes and returns DataFrames; ``keelson.llm.queries`` applies them to
the ``documents`` and ``pages`` tables with production parameters. Nothing else in the library imports
this subpackage.
"""
