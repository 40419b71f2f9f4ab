"""Helpers for streaming queries that process all available input and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse


def create_available_now_writer(
    stream: DataFrame, warehouse: Warehouse, table: str
) -> DataStreamWriter:
    """Create a writer that resumes from the checkpoint of ``table`` and stops after processing all available input."""
    return stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(table)
    ).trigger(availableNow=True)


def append_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table exactly once, and return the table.

    Each write is labelled with its batch id, so a committed batch that Spark retries after a restart is skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if not warehouse.version(table, label):
            warehouse.append(table, transform(batch_df), label)

    create_available_now_writer(stream, warehouse, table).foreachBatch(
        append_batch
    ).start().awaitTermination()
    if not warehouse.current(table):
        warehouse.append(table, transform(create_empty_batch(stream)))
    return warehouse.read(table)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the stream's schema, used to create output tables before any input arrives."""
    return create_local_dataframe(stream.sparkSession, [], stream.schema)
