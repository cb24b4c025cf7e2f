"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``) or
conversations; ``jobs`` applies them to whole tables. Operators take DataFrames
or columns, so extra columns of any name pass through or are left out, never
mixed up. A null text counts as an empty one everywhere.
"""
