"""Preparation of text for training language models.

Each module holds one operator (a function from DataFrame to DataFrame) and the
job that runs it over a table. Nothing outside this package imports it.
"""
