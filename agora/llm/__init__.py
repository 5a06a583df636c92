"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at the end,
the job that applies it to a whole corpus folder.  Nothing outside this
subpackage imports it.
"""
