"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, the queries that
apply it to a folder of corpus tables, and notes on how it behaves at scale.
Nothing outside this subpackage imports it.
"""
