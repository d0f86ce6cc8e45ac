"""Operators that prepare a document corpus for language model training.

All operators read the ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Every input row gets its own result, including duplicate rows and rows with duplicate ids. Null ids are
  preserved and sort last wherever order matters.
- Each text is processed in full, so task memory scales with the longest text.
- Other columns never affect results. Added columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
