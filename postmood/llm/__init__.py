"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-made jobs over landed tables.  Nothing outside this package imports it.
"""
