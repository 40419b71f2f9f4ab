"""Upsert a stream of bronze rows into the silver table, producing the same result as the batch merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.merge import merge_upsert
from tillhouse.schemas import SILVER_SCHEMA, SILVER_TABLE
from tillhouse.sources.id_ranges import load_affected_ranges
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.line_changes import process_line_changes, filter_by_sign

LATEST_LINES_TABLE = "state.silver_winners"


def stream_silver_upsert(bronze_stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each micro-batch into the affected id ranges of the silver table, and return the table.

    The batch job merges into the same table. The two jobs can alternate but must not run concurrently.
    """

    def update_silver(changes_df: DataFrame, label: str) -> None:
        if warehouse.version(SILVER_TABLE, label):
            return
        upserts_df, retractions_df = (
            filter_by_sign(changes_df, sign).to(SILVER_SCHEMA) for sign in (1, -1)
        )
        ranges = load_affected_ranges(
            warehouse, SILVER_TABLE, SILVER_SCHEMA, upserts_df
        )
        # No key distinguishes the stream's null-id row from other null-id rows, so retract it by matching all columns.
        null_id_df = ranges.rows.filter(F.isnull("row_id")).exceptAll(
            retractions_df.filter(F.isnull("row_id"))
        )
        merged_df = merge_upsert(
            ranges.rows.filter(F.isnotnull("row_id")), upserts_df, ["row_id"]
        )
        ranges.rewrite(merged_df.unionByName(null_id_df), label)

    process_line_changes(bronze_stream, warehouse, LATEST_LINES_TABLE, update_silver)
    return warehouse.read(SILVER_TABLE)
