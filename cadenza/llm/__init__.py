"""Corpus preparation for language-model training.

Each module holds one operator that takes and returns DataFrames, and
``queries`` applies them to a folder of tables. ``words``, ``tiles``,
``components`` and ``storage`` are the parts they share.
"""
