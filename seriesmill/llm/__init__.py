"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator with its own interface and, at its end, the job
that applies it to a whole table of a data folder. Nothing outside this
subpackage imports it.
"""
