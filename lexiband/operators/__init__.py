"""Relational building blocks of the profiler.

Every operator takes and returns DataFrames. Keys named ``by`` group the rows
into corpora: each distinct value of the keys is profiled on its own, and an
empty ``by`` takes the whole input as one corpus.
"""
