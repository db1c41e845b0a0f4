"""Preparation of text corpora for language-model training.

Documents are rows of (doc_id, text, lang, source, ...). Each module holds one
operation as a function of DataFrames and a thin ``*_at(spark, folder)`` form
that applies it to the ``documents`` (or other) table of a folder.
"""
