"""Preparation of text corpora for training language models: extraction, scans, deduplication, mixing and packing.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these conventions:

* Null text is treated as an empty string. A null id or source is treated as a separate value.
* Texts are never truncated, regardless of length.
* Extra columns are ignored, or passed through by operators that return documents. They may have any name.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows.
"""
