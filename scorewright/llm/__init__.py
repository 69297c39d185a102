"""Corpus preparation for language-model training: filters, dedup, scrubbing, mixing.

Every operator takes and returns DataFrames. Documents are rows with ``doc_id``
and ``text``; other columns are ignored unless an operator names them. A null
text counts as an empty one everywhere.
"""
