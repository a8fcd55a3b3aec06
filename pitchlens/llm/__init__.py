"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents, pages, vectors or
conversations. Operators read only the columns they name, so any further
columns of a table may have any names. Unless a docstring says otherwise a
null text counts as the empty text and a repeated row gives a repeated result.
"""
