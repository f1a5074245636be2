"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id`, a `text` and any other columns. Unless an operator
documents otherwise:

- null text is treated as an empty string, and stays null wherever text is returned;
- text is processed in full, regardless of length;
- a row with a null doc_id is never compared with other documents, so deduplication leaves it unchanged;
- duplicate rows get the same result and count as one document;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- an empty corpus produces an empty result with the usual schema.

Intermediate tables are written to shared storage, so losing an executor recomputes at most one step.
"""
