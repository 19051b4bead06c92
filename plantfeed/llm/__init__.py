"""Text corpus preparation for language model training: scoring, filtering, cleaning and mixing.

Document operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string, and a null ``doc_id`` is a valid id.
- A document is identified by its id and text together, so different texts with the same id are
  distinct documents. Rows that match on both are *duplicates*.
- Other columns are ignored, whatever their names. Operators that return documents preserve them.
- Texts are processed in full, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
