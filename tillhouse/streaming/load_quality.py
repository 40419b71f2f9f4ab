"""Maintain running counts of data quality violations per load from the bronze stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.audits import violation_count_exprs
from tillhouse.operators.cleaning import clean_fields, with_load_date
from tillhouse.session import session_settings
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import create_available_now_writer

LOAD_QUALITY_TABLE = "quality.loads"
# Every micro-batch commits every state partition, and the state is too small for a large cluster's partition count.
STATE_PARTITIONS = 4


def compute_load_quality(bronze_df: DataFrame) -> DataFrame:
    """Count rows, null ids, null order dates and value rule violations per ``load_date``, including duplicates."""
    return (
        clean_fields(with_load_date(bronze_df))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("row_id")).alias("null_row_ids"),
            F.count_if(F.isnull("order_date")).alias("undated"),
            *violation_count_exprs(),
        )
    )


def stream_load_quality(bronze_stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the quality metrics after each micro-batch, and return the latest metrics.

    The state is only one row per load, so it is never evicted and late-arriving rows still count towards their load.
    """
    metrics_stream = compute_load_quality(bronze_stream)

    def publish_metrics(metrics_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(LOAD_QUALITY_TABLE, metrics_df, f"batch-{batch_id}")

    writer = create_available_now_writer(
        metrics_stream, warehouse, LOAD_QUALITY_TABLE
    ).outputMode("complete")
    with session_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        query = writer.foreachBatch(publish_metrics).start()
    query.awaitTermination()
    return warehouse.create_if_absent(LOAD_QUALITY_TABLE, metrics_stream.schema)
