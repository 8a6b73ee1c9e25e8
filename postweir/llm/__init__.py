"""Operators that turn raw documents into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as empty, and
words are delimited by ASCII whitespace. Operators that add columns overwrite those of the same name
and preserve the rest. Nothing else in the library depends on this package.
"""
