"""Job entry points. Each is called as ``job(spark, data_dir)`` and reads the Parquet tables in a data directory.

Jobs never modify their input. Full refreshes overwrite tables in the warehouse configured by
``spark.tillhouse.warehouse``. If it is unset, each call writes to a new warehouse in the cluster's shared directory.
Ingestion, merge and streaming jobs always use a new warehouse.

Each module has a companion ``<module>_sql.py`` with DuckDB SQL reference queries that tests use to verify its results.
"""
