"""Predefined queries over a directory of Parquet tables. Each query is a function of ``(spark, tables_dir)``.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent.
Queries that write files use a new directory under ``spark.checkpoint.dir``.
"""
