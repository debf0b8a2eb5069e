"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage depends on it.  Operators take and return
DataFrames; modules named after a task hold one operator each, ``queries`` applies
them to the tables of a folder.
"""
