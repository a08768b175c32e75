"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD;
- each text is processed whole, so task memory scales only with the longest text;
- every input row produces one output row, including duplicates and rows with a null ``doc_id``;
- other columns are ignored, regardless of their names;
- empty input produces an empty result with the usual schema.
"""
