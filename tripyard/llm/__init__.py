"""Text preprocessing for language model training: extraction, scoring, deduplication and mixing.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Ids may be null or non-unique. A document is identified by the composite key of id and text, and
  rows that match on both are *duplicate rows* of the same document.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- Empty input produces empty output.

Nothing else in Tripyard depends on this package.
"""
