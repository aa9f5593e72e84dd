"""Corpus preparation for language model training: filter, deduplicate, score, pack and encode.

Operators take documents as a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Other columns are ignored regardless of their names. Filters pass them through unchanged.
- Null and duplicate `doc_id` values are preserved. Nulls sort last when ids are compared.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""
