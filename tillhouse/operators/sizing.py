"""Broadcast and partitioning heuristics based on data and cluster size. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import count_parquet_row_groups

_REPARTITION_THRESHOLD_BYTES = 256 * 1024
_MAX_FOOTERS_READ = 16


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, derived from its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. The paths stay in the JVM because there can be millions of them."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a result is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan would leave most of them idle. Use before expensive per-row work.

    Scan parallelism is limited by the number of row groups. Large inputs have enough and are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if (
        size_bytes < _REPARTITION_THRESHOLD_BYTES
        or 2 * (num_files := count_input_files(df)) >= num_cores
    ):
        return df
    scan_tasks = math.ceil(
        size_bytes / max(_get_sql_conf(spark).filesOpenCostInBytes(), 1)
    )
    files = df.inputFiles() if num_files <= _MAX_FOOTERS_READ else []
    if files and all(file.endswith(".parquet") for file in files):
        scan_tasks = min(
            scan_tasks, sum(count_parquet_row_groups(spark, file) for file in files)
        )
    return df if 2 * scan_tasks >= num_cores else df.repartition(num_cores)


def compute_partition_count(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return the session's shuffle partition count, increased if needed to stay within ``rows_per_task``."""
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / rows_per_task))
