"""Corpus preparation for language model training: filtering, deduplication, tokenization and archives.

Operators take a DataFrame with a string column `text` and, where a unique row key is needed, an integer `doc_id`.
Unless documented otherwise, they return the input rows with added columns, replacing any input column of the
same name. Null text is treated as an empty string, and empty input produces an empty result.
"""
