"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents, pages or benchmark
items, plus a ``*_query`` function that applies it to a folder of tables.
Nothing else in the library imports this subpackage.
"""
