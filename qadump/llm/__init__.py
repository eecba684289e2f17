"""Preparing text for training language models: filtering, deduplication, scanning, packing.

Each module holds one operator on DataFrames, and a query that applies it to the tables of a
folder.  Nothing else in the library imports this package.
"""
