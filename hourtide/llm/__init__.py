"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns and return DataFrames.
Added columns overwrite existing columns of the same name; all other columns are preserved. Nothing else
in the library depends on this package.
"""
