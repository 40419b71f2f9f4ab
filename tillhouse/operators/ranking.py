"""Top-k row selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Ordering = Sequence[Column | str]


def top_k_rows(df: DataFrame, order_by: Ordering, k: int | None) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, or all rows unsorted if ``k`` is None. Each task keeps only ``k``."""
    return df if k is None else df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``. Null keys form their own group.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed key does not overload a task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group by ``order_by``, with all its columns."""
    return top_k_per_group(df, keys, order_by, 1, "_position").drop("_position")
