"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general DataFrame interface; ``queries`` applies
them to stored tables.
"""
