"""Operators that prepare a text corpus for training language models.

All operators take a table of documents with an integer `doc_id` and a `text`, and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Results have one row per input row, so duplicate rows are preserved and empty input produces empty output.
- Rows with the same ID are each evaluated on their own text. Null IDs are preserved and never win a tie-break.
- Extra columns are ignored, regardless of name. Filters pass them through unchanged.
"""
