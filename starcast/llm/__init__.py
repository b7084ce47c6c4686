"""Operators that turn raw web text into training data for language models.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* Null text is treated as empty, and texts are never truncated, regardless of length.
* A word is a run of characters other than ASCII whitespace.
* Operators that add columns preserve all input columns, overwriting any with an output's name.
* Empty input produces an empty DataFrame with the usual output schema.
* Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor only
  requires rerunning its active tasks.
"""
