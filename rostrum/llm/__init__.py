"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, except for clustering, which
takes ``vec_id`` and ``embedding``. Unless an operator documents otherwise:

- It returns one row per input row, so duplicates are preserved and empty input produces empty output.
- Null text is treated as an empty string. A null ``doc_id`` is retained and sorts last.
- Other columns pass through regardless of their names or null values, except that an output column overwrites
  an input column of the same name. The ``drop_*`` operators add no columns.
"""
