"""Preparation of text corpora for language-model training.

Each module holds one operator: a function that takes DataFrames and returns a
DataFrame. ``jobs`` applies the operators to a folder of tables.
"""
