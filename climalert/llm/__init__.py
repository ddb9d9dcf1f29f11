"""Operators that turn a text corpus into training data for language models.

Nothing else in climalert depends on this package. ``queries`` applies each operator to the tables
in a corpus directory.
"""
