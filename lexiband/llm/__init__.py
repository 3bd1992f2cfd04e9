"""Operators that turn raw web text into training data for language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to the tables ``documents``, ``pages`` and
``embeddings``. Operators read only the columns they name, so further columns
of a table, whatever they are called, never get in the way.
"""
