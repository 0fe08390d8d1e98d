"""Preparing text for training language models: cleaning, deduplication, privacy and encoding.

Every module holds one operator over a DataFrame, and a query that applies it to a
folder of tables.
"""
