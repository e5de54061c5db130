"""Operators for preparing text corpora: scans, duplicates, search, tokens and classifiers.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
