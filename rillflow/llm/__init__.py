"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library imports this subpackage.  Every operator takes and
returns DataFrames; the ``*_job`` function beside it reads its table from a
folder and returns one digest row per input row.
"""
