"""Operators that turn a document corpus into language-model training data.

Every operator takes and returns DataFrames; ``jobs`` applies them to whole
tables. Nothing outside this subpackage imports it.
"""
