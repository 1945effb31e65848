"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` holds one job per
operator over a folder of tables. Models are always learned from the tables
at hand, and vocabulary files are passed in by path.
"""
