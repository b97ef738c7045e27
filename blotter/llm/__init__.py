"""Operators that prepare a corpus of documents for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each input row produces one output row, so empty input gives an empty result and duplicate rows
  are preserved. Rows with the same id but different text are each evaluated on their own text.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through, nulls included. A result column overwrites one with the same name.

Each operator documents how it handles ties and null ids.
"""
