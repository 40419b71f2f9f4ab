"""Replay a stored table as a streaming source, for example to run a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizing import count_input_files
from tillhouse.sources.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3


def replay_table(
    spark: SparkSession, path: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream all rows of a Parquet table in about ``num_batches`` micro-batches, preserving its schema.

    The file source cannot split a file across batches, so a table with too few files is first copied to smaller files.
    """
    df = spark.read.parquet(path)
    if count_input_files(df) < num_batches:
        rows_per_file = math.ceil(
            df.count() / (num_batches * max(df.rdd.getNumPartitions(), 1))
        )
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(count_input_files(df) / num_batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
