"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` holds the
entry points that run one operator over a folder of tables.
"""
