"""Operators that turn a raw text corpus into training data for language models.

Documents are passed as DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library
depends on this subpackage.
"""
