"""Operators that turn a document corpus into language-model training data.

Each module holds one operator as plain DataFrame functions; ``jobs`` applies
them to the stored tables.  Nothing else in the library imports this package.
"""
