"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, names the columns it reads as
arguments, ignores any other column, and keeps each input row's result whole:
no operator samples, caps or truncates its input.  ``jobs`` holds the named
jobs over the corpus tables.
"""
