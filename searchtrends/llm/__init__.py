"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` applies each of them to the tables of a folder.  Nothing else in
the library depends on this subpackage.
"""
