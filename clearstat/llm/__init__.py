"""Operators that prepare large text corpora for language-model training.

Each module holds one operator, which takes DataFrames and column values as arguments, and the
query that applies it to a folder of tables. Texts are always processed whole; a null text
counts as an empty one unless a docstring says otherwise.
"""
