"""Operators that turn a text corpus into training data for language models.

Each operator reads only its declared columns, so extra columns never collide with internal ones.
Null text is treated as an empty string, and empty input produces an empty result. Rows with the same
``doc_id`` and ``text`` are *duplicates* of one document; each operator documents how it handles
duplicates and null IDs. Nothing else in the library imports this package.
"""
