"""Operators for preparing text corpora for language-model training.

Each module holds one operator and, at its end, the job that applies it to a
data folder's tables.  Nothing else in the library imports this subpackage.
"""
