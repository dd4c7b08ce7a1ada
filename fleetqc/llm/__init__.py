"""Preparation of text corpora for language-model training.

Each module holds one operator over tables of documents or vectors. They take
DataFrames and column names, use only the columns they name, and return new
DataFrames; ``queries`` applies them to a folder of tables.
"""
