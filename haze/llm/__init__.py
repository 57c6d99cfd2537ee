"""Preparing text corpora for language models: filters, deduplication, tokens and shards.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and any further columns) and the job that applies it to a folder of
Parquet tables. Nothing else in the package imports this subpackage.
"""
