"""Predefined queries over a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that also write tables take an ``output``
directory, which defaults to a new directory in the session's shared checkpoint location. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL where possible; the tests compare their results.
"""
