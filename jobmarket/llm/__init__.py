"""Preparation of text corpora for language-model training, as Spark jobs.

Documents are rows with an id, a text and any further columns. Every operator takes the names
of the columns that it reads, so other columns never clash with its own.
"""
