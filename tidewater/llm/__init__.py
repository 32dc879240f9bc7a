"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents or conversations.
Operators take and return DataFrames, name their id and text columns as
parameters, and select what they need first, so that further columns of the
input never clash with their own.
"""
