"""Preparation of text corpora for training language models.

Operators on tables of documents (``doc_id``, ``text``, ...) and vectors.  Each
module holds one operator with its general interface and a thin query that
applies it to a folder of tables.
"""
