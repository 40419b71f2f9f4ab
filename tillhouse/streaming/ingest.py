"""Ingest CSV files from the landing directory into the append-only bronze table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.names import normalize_column_names
from tillhouse.functions.parsing import strict_integer
from tillhouse.schemas import BRONZE_TABLE, SOURCE_COLUMNS
from tillhouse.session import session_settings
from tillhouse.sources.csv_files import csv_header, stream_csv_text
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import create_available_now_writer

log = logging.getLogger(__name__)


def _get_small_file_configs(spark: SparkSession) -> dict[str, str]:
    """Return small-file configs. Spark defaults to a listing task per file and a 4 MB open cost, which skews tasks."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }


def ingest_landing_folder(
    warehouse: Warehouse, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append the records of all CSV files not yet ingested, and return the bronze table.

    Column names come from the CSV header and are fixed for the run. Only ``row_id`` is cast: schema inference would
    strip leading zeros from postal codes, and a single malformed file could change the table's schema.
    """
    spark = warehouse.spark
    columns = normalize_column_names(csv_header(spark, landing_dir)) or SOURCE_COLUMNS
    csv_stream = stream_csv_text(spark, landing_dir, columns, files_per_batch)
    if "row_id" in columns:
        csv_stream = csv_stream.withColumn("row_id", strict_integer(F.col("row_id")))

    target_df = warehouse.create_if_absent(BRONZE_TABLE, csv_stream.schema)
    if target_df.columns != csv_stream.columns:
        raise ValueError(
            f"The files in {landing_dir} have the columns {columns}, but bronze has {target_df.columns}."
        )
    identifier = warehouse.identifier(BRONZE_TABLE)
    with session_settings(spark, _get_small_file_configs(spark)):
        create_available_now_writer(csv_stream, warehouse, BRONZE_TABLE).toTable(
            identifier, format="parquet"
        ).awaitTermination()

    spark.catalog.refreshTable(identifier)
    bronze_df = warehouse.read(BRONZE_TABLE)
    log.info("%s holds %d rows", BRONZE_TABLE, bronze_df.count())
    return bronze_df
