"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and archiving.

All operators follow these conventions unless documented otherwise.

- A document table has an integer `doc_id` and a `text` column. Words are delimited by ASCII whitespace.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Every input row gets a result. Rows with the same id and text are one document and all get the same result. Rows
  that share only the id are distinct documents. Documents are ordered by id (nulls last), then by a hash of the text.
- Empty input produces empty output.
- Extra columns never affect the result. When they are passed through, an output column overwrites one of the same name.
"""
