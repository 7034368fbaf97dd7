"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, operators handle edge cases as follows:

* Null text is treated as an empty string, and long text is never truncated.
* Rows with a null or duplicate ``doc_id`` are still processed, each using its own text.
* Extra columns never affect results, regardless of their names. Filters preserve them unchanged.
* Empty input produces an empty result with the usual schema.

Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
