"""Range partitioning of order line tables by ``row_id``, so that a merge reads and rewrites only affected ranges.

Each range is a warehouse table partition named after its lower bound. IDs may be dense or sparse, so ranges have no
fixed width: a range that exceeds ``spark.tillhouse.rowsPerRange`` is split on its next write. Null IDs go in the
lowest range.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.arrays import literal_array, count_at_most
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import PART_COLUMN, DEFAULT_PART, Warehouse

RANGE_SETTING = "spark.tillhouse.rowsPerRange"
ROWS_PER_RANGE = 20_000_000

_MIN_ROW_ID = -(2**63)
# Maximum number of ranges a task writes concurrently. Rows are shuffled only above this, to limit the file count.
_MAX_OPEN_RANGES = 16
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_RANGES + 1)
}


def _range_start(starts: Sequence[int]) -> Column:
    """Return the largest of the sorted ``starts`` that is at most ``row_id``, defaulting to the first."""
    if len(starts) == 1:
        return F.lit(starts[0])
    return F.get(
        literal_array(starts, "long"),
        count_at_most(starts[1:], "long", F.col("row_id")),
    )


@dataclass(frozen=True)
class LoadedRanges:
    """Selected ranges of a table and their existing ``rows``. ``whole`` is true if the full table was loaded."""

    warehouse: Warehouse
    name: str
    starts: Sequence[int]
    rows: DataFrame
    whole: bool

    def rewrite(self, merged: DataFrame, label: str | None = None) -> None:
        """Atomically overwrite these ranges with ``merged``, which must include all of their existing IDs."""
        ids = merged.select("row_id", _range_start(self.starts).alias("start"))
        row_counts = dict(ids.groupBy("start").count().collect())
        if self.whole and not row_counts:
            self.warehouse.replace(self.name, merged, label)
            return
        starts = sorted({*self.starts, *self._cuts(ids, row_counts)})
        partitioned = merged.withColumn(PART_COLUMN, _range_start(starts))
        if len(starts) > _MAX_OPEN_RANGES:
            partitioned = partitioned.hint("rebalance", PART_COLUMN)
        with session_settings(self.warehouse.spark, _CONCURRENT_WRITER_SETTINGS):
            self.warehouse.replace_parts(self.name, partitioned, label, self.whole)

    def _cuts(self, ids: DataFrame, row_counts: dict[int, int]) -> list[int]:
        """Return the boundary IDs that split each oversized range into ranges of about half the row limit."""
        max_rows = int(
            self.warehouse.spark.conf.get(RANGE_SETTING, None) or ROWS_PER_RANGE
        )
        splits = {
            start: math.ceil(2 * count / max_rows)
            for start, count in row_counts.items()
            if count > max_rows
        }
        if not splits:
            return []
        steps = 4 * max(splits.values())
        probabilities = literal_array((step / steps for step in range(steps)), "double")
        quantiles_col = F.percentile_approx("row_id", probabilities, 10 * steps)
        quantiles = (
            ids.filter(F.col("start").isin(*splits))
            .dropna()
            .groupBy("start")
            .agg(quantiles_col)
            .collect()
        )
        bounds = [
            (q[n * steps // splits[start]], q[0])
            for start, q in quantiles
            for n in range(splits[start])
        ]
        return [bound for bound, min_id in bounds if bound > min_id]


def load_affected_ranges(
    warehouse: Warehouse, name: str, schema: StructType, lines: DataFrame | None
) -> LoadedRanges:
    """Load the ranges that cover the IDs in ``lines``.

    Loads the full table if ``lines`` is ``None`` or the table is not yet range-partitioned.
    """
    paths = warehouse.parts(name)
    if lines is None or not paths or DEFAULT_PART in paths:
        return LoadedRanges(
            warehouse,
            name,
            [_MIN_ROW_ID],
            warehouse.create_if_absent(name, schema),
            whole=True,
        )
    affected_ranges = lines.select(
        _range_start(sorted({_MIN_ROW_ID, *map(int, paths)}))
    ).distinct()
    starts = sorted(start for (start,) in affected_ranges.collect())
    existing = [paths[str(start)] for start in starts if str(start) in paths]
    spark = warehouse.spark
    rows = (
        spark.read.schema(schema).parquet(*existing)
        if existing
        else create_local_dataframe(spark, [], schema)
    )
    return LoadedRanges(warehouse, name, starts, rows, whole=False)
