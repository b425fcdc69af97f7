"""Text corpus preparation for language model training: cleaning, deduplication, mixing and output.

All operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follow these rules:

- Null text has zero words. A null ``doc_id`` is a valid ID and sorts last.
- Rows with the same ``doc_id`` and ``text`` are treated as one document, and each gets that document's result.
  Rows with the same ID but different text are distinct documents.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
- Each text is processed whole, so it must fit in a single task's memory.
"""
