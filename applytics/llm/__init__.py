"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. A corpus is any DataFrame with ``doc_id`` and ``text`` columns.
Unless documented otherwise, operators read no other columns and treat null text as an empty string.
Nothing else in the library depends on this package.
"""
