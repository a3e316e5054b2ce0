"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder.  Nothing else in the
library imports this package.
"""
