"""Operators that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame;
``fennec.llm.queries`` applies them to the tables of a data folder. Nothing else
in the library imports this subpackage.
"""
