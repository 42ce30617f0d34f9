"""Preparing text corpora for training language models.

Each module holds one operation over DataFrames of documents, pages,
conversations or vectors; ``queries`` applies them to whole tables.
"""
