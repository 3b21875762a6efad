"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenisation and packing.

Operators take a DataFrame with `doc_id` (bigint) and `text`. Unless documented otherwise, null text
is treated as empty, empty input gives empty output, and extra columns are ignored regardless of their
names. Operators that return the documents themselves (`drop_*`, `redact`, `clean_documents`) preserve all columns.
"""
