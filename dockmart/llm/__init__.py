"""Operators that turn a corpus of documents into training data for language models.

Operators read ``doc_id`` and ``text``; some also read ``lang`` and ``source``. Each documents how it handles nulls,
duplicate rows and empty input. Extra columns never collide with an operator's own: filters pass them through
unchanged, and all other operators drop them.

Nothing else in the library depends on this package.
"""
