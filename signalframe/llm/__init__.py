"""Corpus preparation for language models: filtering, deduplication, mixing, tokenization, archives and embeddings.

The operators take DataFrames and column names, and share these conventions:

- Null text is treated as empty, and a *word* is a run of characters other than ASCII whitespace.
- Text is never truncated, regardless of its length.
- Other columns pass through, whatever their names. A result column replaces an input column of the same name.
- Empty input produces empty output.
- Intermediate results are written to `spark.checkpoint.dir`, so losing an executor only reruns its tasks.

Nothing else in signalframe depends on this package.
"""
