"""Operators that prepare text corpora for language-model training.

Each module holds one operator. They take DataFrames and column names and
return DataFrames; ``queries`` applies them to the tables of a data folder.
Nothing outside this package imports it.
"""
