"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents and the query that
applies it to the ``documents`` table. Operators read only the id and text
columns they are told to use, so further columns of any name do no harm.
"""
