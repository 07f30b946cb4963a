"""Text corpus preparation for language model training: archiving, filtering, deduplication and tokenization.

Operators take and return DataFrames. Unless a module states otherwise, they follow these conventions:

- Each input row produces one output row, so an empty input returns an empty DataFrame with the full output schema.
- Null text is treated as an empty string.
- Each text is processed in full by a single task, using memory proportional to its length.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- A document is identified by its id and text. Rows that match on both are the same document and get the same result.
  Rows that only share an id are different documents.
- "Earlier" means a smaller id. Null ids sort last, and ties are broken by the hash of the text.

Intermediate results are written to the ``spark.checkpoint.dir`` directory, so jobs tolerate executor loss at any time.
"""
