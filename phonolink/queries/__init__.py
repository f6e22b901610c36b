"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

They run the library's jobs with fixed parameters for three owners: ``a`` and ``b`` with plaintext records and
``c`` with a published file. Queries that write output use a new directory under ``spark.checkpoint.dir``.

A constant named after a query with an ``_SQL`` suffix is its DuckDB reference implementation, written for
clarity rather than scalability. The tests compare the two results.
"""
