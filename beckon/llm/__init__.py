"""Operators that prepare text and embeddings for training language models.

Each operator has its own module and accepts any DataFrame with the required columns.
:mod:`beckon.llm.queries` applies them to a directory of corpus tables. Nothing else in the library depends on
this package.
"""
