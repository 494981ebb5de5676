"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

Operators take a DataFrame of documents with ``doc_id`` (BIGINT) and ``text``, or of embeddings with
``vec_id`` (BIGINT) and ``embedding``. Unless an operator's docstring says otherwise:

- null text is treated as an empty string, and nulls in other columns are preserved;
- each input row, including duplicates, produces one output row, and empty input gives empty output;
- other columns are passed through, but an output column overwrites one with the same name;
- documents are never truncated. A task holds a few megabytes of text at a time, or a single
  document if that is larger, and peak memory usage is up to about twenty times that size.
"""
