"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to the whole tables
of a folder.  Nothing outside this package imports it.
"""
