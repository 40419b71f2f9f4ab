"""Shared DataFrame helpers for the corpus operators. None of them collects an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources.scratch import Materializer


def join_decisions(
    df: DataFrame, join_key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the narrow ``decisions`` table, keyed by ``doc``, back to the wide input rows.

    Input columns are packed into a ``row`` struct to avoid name collisions. A shuffle hash join avoids sorting them.
    """
    packed = df.select(F.struct("*").alias("row"), join_key.alias("doc"))
    return packed.join(decisions.hint("shuffle_hash"), "doc", how)


def unpack_row_struct(
    df: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the columns in ``updates``."""
    row = F.col("row")
    for name, value in (updates or {}).items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic uniform sample of up to ``max_rows`` distinct rows, chosen by smallest hash."""
    hashed = df.withColumn("_draw", F.xxhash64(*df.columns))
    max_hash = (
        hashed.select("_draw")
        .distinct()
        .orderBy("_draw")
        .limit(max_rows)
        .agg(F.max("_draw"))
        .first()[0]
    )
    return (
        hashed.filter(F.col("_draw") <= F.lit(max_hash))
        .dropDuplicates(["_draw"])
        .drop("_draw")
    )


def add_exclusive_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    materializer: Materializer,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over the preceding rows of the same ``within`` group.

    Rows are range-partitioned evenly, regardless of group size. Each partition computes local sums, and only the
    partition totals are combined. ``df`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    partition_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(F.lit(0), *within),
    }
    partitioned = materializer(
        df.repartitionByRange(*within, *order_by).withColumns(partition_cols)
    )
    totals = partitioned.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offset_window = Window.partitionBy("_group").orderBy("_range")
    offsets = totals.select(
        *partition_cols,
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}")
            for name in values
        ),
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.repartitionById(
            get_shuffle_partitions(df.sparkSession), F.col("_range")
        )
        .withColumns(
            {
                name: F.sum(value).over(running_window) - value
                for name, value in values.items()
            }
        )
        .join(offsets, list(partition_cols))
        .select(
            *df.columns,
            *((F.col(name) + F.col(f"_{name}")).alias(name) for name in values),
        )
    )


def replicate_to_tiles(
    df: DataFrame,
    hash_key: Column | str,
    this_side: tuple[str, Column],
    other_side: tuple[str, Column],
) -> DataFrame:
    """Hash each row to one slice on its side of a comparison and replicate it for every slice on the other side.

    ``this_side`` and ``other_side`` are ``(column name, slice count)`` pairs. Each pair of slices forms a tile of
    bounded size, which spreads a skewed bucket across many tasks without missing any pair.
    """
    (slice_col, num_slices), (other_slice_col, num_other_slices) = this_side, other_side
    sliced = df.withColumn(slice_col, F.pmod(F.xxhash64(hash_key), num_slices))
    return sliced.withColumn(
        other_slice_col,
        F.explode(F.sequence(F.lit(0).cast("long"), num_other_slices - 1)),
    )
