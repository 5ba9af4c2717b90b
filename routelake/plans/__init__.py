"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The data directory contains the input tables as ``<name>.parquet``; see ``routelake.schemas``.
Queries that write tables use a new database under ``spark.checkpoint.dir``. To write to a
persistent data lake and warehouse, use ``routelake.jobs`` or the CLI instead.

Each ``<module>_sql`` contains the DuckDB reference SQL that ``<module>`` is tested against.
"""
