"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, at its end, the
query that runs it over a folder of tables. Text columns may be null or empty
and tables may be empty; each docstring states the result for such rows.
"""
