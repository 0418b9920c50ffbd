"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: DataFrame in, DataFrame out, with production
parameters as keyword defaults.  ``queries`` applies each operator to its whole
table.  Nothing else in the library imports this subpackage.
"""
