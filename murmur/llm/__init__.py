"""Operators that prepare text, page and vector tables for language-model training.

Each module holds one operator and works on any DataFrame with the named
columns; ``jobs`` binds the operators to a folder of tables. Nothing else in
the library imports this subpackage.
"""
