"""Text corpus preparation for language model training: scoring, deduplication and mixing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Each row is a
document, even if its id is null or duplicated. Reports return one row per document and ignore all
other columns. Filters return the retained rows unchanged, regardless of their other column names.
"""
