"""Operators that turn a text corpus into training data. Nothing else in daylake depends on them.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a `text` column,
ignores all other columns, and follows the input rules of `documents.documents`.
"""
