"""Corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and sharding.

Every operator takes DataFrames and the names of the columns it reads. Output columns overwrite input columns with the
same name. All other input columns, regardless of name, have no effect on the operator.
"""
