"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents or vectors;
``jobs`` applies them to a folder of tables.
"""
