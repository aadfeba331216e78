"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames; none of the other packages of the
library imports from here.
"""
