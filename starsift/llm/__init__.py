"""Corpus preparation for language model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` (BIGINT) and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and null IDs are allowed and sort first;
* every input row, including duplicates, produces one output row, and empty input produces empty output;
* other columns are never read, and output columns overwrite existing columns of the same name.
"""
