"""Consecutive, globally ordered row numbering without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast, get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# A few hundred buckets per partition keep the partitions balanced. The cap limits the broadcast offset table's size.
_BITS_PER_PARTITION = 8
_MAX_BUCKET_BITS = 20
_HEAD_DIGITS = 15


def add_surrogate_keys(df: DataFrame, fingerprint: Column, key_col: str) -> DataFrame:
    """Prepend a surrogate key ``key_col`` that numbers the rows 1..N by ascending hexadecimal ``fingerprint``.

    Ties are broken by the columns from left to right, nulls first, so the keys depend only on the row values.
    """
    bucket_bits = min(
        get_shuffle_partitions(df.sparkSession).bit_length() + _BITS_PER_PARTITION,
        _MAX_BUCKET_BITS,
    )
    # The numeric hash prefix resolves nearly every sort comparison. Keep it non-nullable, or the join on the bucket
    # would make Spark rehash every source row just to filter out nulls.
    hash_prefix = F.coalesce(
        F.conv(F.substring("_hash", 1, _HEAD_DIGITS), 16, 10).cast("long"), F.lit(0)
    )
    bucketed = (
        df.withColumn("_hash", fingerprint)
        .withColumns({"_head": hash_prefix, "_hash": F.unhex("_hash")})
        .withColumn("_bucket", F.shiftright("_head", 4 * _HEAD_DIGITS - bucket_bits))
    )
    return _number_across_buckets(
        bucketed, ["_head", "_hash", *df.columns], key_col
    ).select(key_col, *df.columns)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column ``name``, ordered by ``order_by`` and partitioned by ``within``."""
    if fits_broadcast(df):
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order_by))
            .cast("long"),
        )
    # Range boundaries are sampled, so materialize the bucket assignments before counting rows per bucket.
    bucketed = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_bucket", F.spark_partition_id()
        )
    )
    return _number_across_buckets(bucketed, order_by, name, within).select(
        *df.columns, name
    )


def _number_across_buckets(
    df: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows per ``_bucket`` and add cumulative offsets. Buckets must be a bounded set of sort key ranges."""
    bucket_cols = [*within, "_bucket"]
    repartitioned = df.repartition(*bucket_cols)
    numbered = repartitioned.withColumn(
        name, F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order_by))
    )
    # Referencing every column prevents column pruning, so the count reuses the shuffle instead of recomputing it.
    always_true = F.hash(*repartitioned.columns) <= 2**31 - 1
    bucket_sizes = repartitioned.groupBy(*bucket_cols).agg(
        F.count_if(always_true).alias("_size")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy("_bucket"))
    offsets = bucket_sizes.select(
        *bucket_cols, (running_total - F.col("_size")).alias("_offset")
    )
    return numbered.join(F.broadcast(offsets), bucket_cols).withColumn(
        name, F.col("_offset") + F.col(name)
    )
