"""Convert a stream of bronze order lines into a changelog of the latest version of each line.

A line's first version is emitted as an insert (``sign`` +1). A higher-ranked version emits an insert plus a retraction
(-1) of the version it supersedes; a lower-ranked one emits nothing. The only state is a table of the latest versions,
partitioned by id range, and each batch reads and rewrites only the affected ranges. No watermark is needed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import (
    add_derived_columns,
    clean_fields,
    latest_per_row_id,
    version_order,
)
from tillhouse.operators.merge import merge_upsert
from tillhouse.sources.id_ranges import load_affected_ranges
from tillhouse.sources.scratch import intermediates
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import create_available_now_writer, create_empty_batch


def compute_line_changes(incoming_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compare a deduplicated batch with the current state and return the resulting inserts and retractions."""
    incoming_ids_df = incoming_df.select(F.col("row_id").alias("contested_id"))
    existing_df = state_df.join(
        incoming_ids_df, F.col("row_id").eqNullSafe(F.col("contested_id")), "left_semi"
    )
    # Each id has at most two rows here. On a tie the existing row is kept and no change is emitted.
    version_window = Window.partitionBy("row_id").orderBy(
        *version_order(incoming_df), "sign"
    )
    return (
        incoming_df.withColumn("sign", F.lit(1))
        .unionByName(existing_df.withColumn("sign", F.lit(-1)))
        .withColumn("winning_sign", F.first("sign").over(version_window))
        .filter(F.col("winning_sign") == 1)
        .drop("winning_sign")
    )


def filter_by_sign(changes_df: DataFrame, sign: int) -> DataFrame:
    """Return the inserted (+1) or retracted (-1) rows, without the ``sign`` column."""
    return changes_df.filter(F.col("sign") == sign).drop("sign")


def process_line_changes(
    bronze_stream: DataFrame,
    warehouse: Warehouse,
    state_table: str,
    apply_changes: Callable[[DataFrame, str], None],
) -> None:
    """Call ``apply_changes`` with each micro-batch's changes and label, then update the state table.

    A batch retried after a restart has the same label, which ``apply_changes`` must use to keep its writes idempotent.
    Until the state table is updated, a retry also produces the same changes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        label = f"batch-{batch_id}"
        with intermediates(batch_df.sparkSession) as materialize:
            incoming_df = materialize(
                add_derived_columns(latest_per_row_id(clean_fields(batch_df)))
            )
            ranges = load_affected_ranges(
                warehouse, state_table, incoming_df.schema, incoming_df
            )
            changes_df = materialize(compute_line_changes(incoming_df, ranges.rows))
            apply_changes(changes_df, label)
            ranges.rewrite(
                merge_upsert(
                    ranges.rows,
                    filter_by_sign(changes_df, 1),
                    ["row_id"],
                    nulls_match=True,
                ),
                label,
            )

    create_available_now_writer(bronze_stream, warehouse, state_table).foreachBatch(
        process_batch
    ).start().awaitTermination()
    if not warehouse.current(state_table):
        process_batch(create_empty_batch(bronze_stream), "none")
