"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (integer) and ``text`` columns, processes
texts in full, treats null text as empty, and returns an empty DataFrame with its usual schema for empty input.
"""
