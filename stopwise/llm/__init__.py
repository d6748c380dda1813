"""Operators that prepare language model training data from a DataFrame of documents.

A documents DataFrame has an integer ``doc_id``, a string ``text`` and optionally other columns.
"""
