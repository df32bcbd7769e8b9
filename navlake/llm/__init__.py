"""Text corpus preparation for model training: filtering, deduplication, mixing and tokenization.

Text operators take a DataFrame with an integer `doc_id` and a `text` column. They read only the
columns they need, so extra columns never cause name conflicts. Empty input produces an empty
result with the usual schema. Each operator's docstring describes how it handles nulls, empty
texts, ties and duplicate rows. Texts are never truncated: task memory is a fixed overhead plus a
small multiple of the task's longest text.

Nothing else in the library imports this package.
"""
