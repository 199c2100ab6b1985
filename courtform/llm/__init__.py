"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

All operators follow these conventions unless documented otherwise:

- Documents are rows with a ``doc_id`` and a ``text``. Null text is treated as empty, and invalid
  UTF-8 bytes are read as U+FFFD. Texts are never truncated.
- Ids are passed through. They may be null or duplicated, and every row gets its own result.
- Other columns are ignored regardless of name, and filters return them unchanged.
- Empty input produces an empty result with the usual schema.
"""
