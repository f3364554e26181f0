"""Text corpus preparation for language models: extraction, filtering, deduplication, tokenization and layout.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Only the columns specified in a call are read, so other columns may have any name.
- Ids may be duplicated or null. Every input row gets its own result.
- Empty input produces an empty result with the usual output schema.
"""
