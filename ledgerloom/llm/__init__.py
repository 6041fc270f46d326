"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has an integer ``doc_id``, a ``text`` and, for some operators, a ``source``.
Nothing else in the library depends on this subpackage.
"""
