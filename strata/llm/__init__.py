"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) or pages, built from DataFrame operations and, where
those cannot express the work, Arrow batches inside Spark tasks.
"""
