"""Operators that prepare text corpora for training language models.

Each module contains one operator or shared helpers; `queries` applies the operators to a
directory of tables. The rest of the library does not depend on this package.
"""
