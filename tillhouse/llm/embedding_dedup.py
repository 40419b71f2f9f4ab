"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and so do
their projections onto orthonormal axes. Vectors are sorted by their cell in a grid of that width over the leading
principal axes. Intervals of the sorted sequence are then joined recursively, first by Spark down to blocks and then
within tasks down to small leaf slices. Interval pairs whose bounding boxes are more than epsilon apart are pruned. The
join is exact.

A block is shuffled once for each block it is paired with. The block size therefore scales with the largest label
group, up to what fits in a task's memory.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, map_groups
from tillhouse.llm.columns import fingerprint
from tillhouse.llm.frames import add_exclusive_prefix_sums
from tillhouse.llm.links import (
    LINK_STATS_SCHEMA,
    Links,
    summarize_links,
    compute_link_stats,
)
from tillhouse.llm.vectors import (
    as_matrix,
    is_finite_nonzero,
    principal_axes,
    normalize_rows,
    most_common_dimension,
)
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.scratch import Materializer, intermediates, materialize

_PARTS_PER_INTERVAL = 8
_MAX_LEAF_ROWS = 256
_BLOCKS_PER_LABEL = 8
_LEAST_BLOCK_ROWS = 2048
_MOST_BLOCK_ROWS = 1 << 15
_MOST_BLOCK_VALUES = 1 << 22
# Added to epsilon. Far larger than any rounding error in a projection.
_FLOAT_TOLERANCE = 1e-7


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    grid_axes: int = 12,
    block_rows: int | None = None,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether that is the row's own id). Each task holds two
    blocks of ``block_rows`` rows, by default 2,048 to 32,768 depending on the data. This does not affect the result.

    A row is never linked if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Repeated rows count as ordinary duplicates, so all rows
    that share the smallest id are kept. A non-null id always takes precedence over a null one as the smallest. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1.")
    is_valid = is_finite_nonzero(F.col("embedding")) & F.col("label").isNotNull()
    group_key = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    dedup_key = F.when(is_valid, fingerprint(group_key, "embedding"))
    keyed_df = embeddings_df.select(
        "vec_id", "embedding", group_key.alias("group"), dedup_key.alias("fingerprint")
    )
    valid_df = keyed_df.filter(F.col("fingerprint").isNotNull())
    with intermediates(embeddings_df.sparkSession) as materializer:
        distinct_df = valid_df.groupBy("fingerprint", "group").agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
        nodes_df = materializer(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        link_stats_df = _grid_order_join(
            nodes_df, threshold, grid_axes, block_rows, materializer
        )
        summary_df = materialize(summarize_links(nodes_df, link_stats_df, materializer))
    joined_df = join_lookups(valid_df, [Lookup(summary_df, ["fingerprint"])], "inner")
    linked_df = joined_df.select(
        "vec_id", "n_links", F.col("leader").alias("component_id")
    )
    invalid_df = keyed_df.filter(F.col("fingerprint").isNull()).select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )
    return linked_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def choose_block_size(max_label_rows: int, max_dimension: int) -> int:
    """Return the number of rows per block, given the largest label's row count and the largest vector dimension."""
    row_limit = min(_MOST_BLOCK_ROWS, _MOST_BLOCK_VALUES // max_dimension)
    return max(
        _LEAST_BLOCK_ROWS, min(math.ceil(max_label_rows / _BLOCKS_PER_LABEL), row_limit)
    )


def _grid_order_join(
    nodes_df: DataFrame,
    threshold: float,
    grid_axes: int,
    block_rows: int | None,
    materializer: Materializer,
) -> DataFrame:
    """Self-join the distinct vectors by similarity and return their link statistics."""
    epsilon = math.sqrt(2 - 2 * threshold) + _FLOAT_TOLERANCE
    group_stats_df = nodes_df.groupBy("group").agg(
        F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    )
    max_label_rows, max_dimension = (
        value or 1
        for value in group_stats_df.agg(F.max("rows"), F.max("width")).first()
    )
    block_rows = block_rows or choose_block_size(max_label_rows, max_dimension)
    axes = principal_axes(nodes_df, most_common_dimension(nodes_df), grid_axes)
    grid_df = materializer(
        _assign_grid_cells(
            nodes_df.select("group", "node", "copies", "embedding"), axes, epsilon
        )
    )
    ordered_df = add_exclusive_prefix_sums(
        grid_df,
        {"position": F.lit(1)},
        ["cell", "node"],
        materializer,
        within=["group"],
    )
    blocked_df = materializer(
        ordered_df.withColumn("interval", F.floor(F.col("position") / block_rows)).drop(
            "cell"
        )
    )
    points_df = blocked_df.select(
        "group", "interval", F.col("point").alias("low"), F.col("point").alias("high")
    )
    boxes_df = materializer(_bounding_boxes(points_df, axes.shape[1]))
    pairs_df = find_nearby_interval_pairs(
        boxes_df, math.ceil(max_label_rows / block_rows), axes.shape[1], epsilon
    )
    pair_blocks_df = pairs_df.withColumn(
        "interval", F.explode(F.array_distinct(F.array("left", "right")))
    )
    join_pair = partial(_join_blocks, threshold=threshold, epsilon=epsilon)
    return map_groups(
        blocked_df.join(pair_blocks_df, ["group", "interval"]),
        pairs_df.columns,
        ["position"],
        join_pair,
        LINK_STATS_SCHEMA,
    )


def _assign_grid_cells(
    nodes_df: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add columns for each vector's projection (``point``) and grid cell (``cell``)."""

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                sub_batch = batch.filter(dimensions == dimension)
                # Truncating or padding unit vectors never increases the distance between them.
                points = (
                    normalize_rows(as_matrix(sub_batch["embedding"]))[:, : len(axes)]
                    @ axes[:dimension]
                )
                offsets = np.arange(len(sub_batch) + 1, dtype=np.int32) * axes.shape[1]
                cells = np.floor(points / epsilon).astype(np.int32)
                sub_batch = sub_batch.append_column(
                    "point", pa.ListArray.from_arrays(offsets, points.ravel())
                )
                yield sub_batch.append_column(
                    "cell", pa.ListArray.from_arrays(offsets, cells.ravel())
                )

    return nodes_df.mapInArrow(
        assign_cells, f"{nodes_df.schema.toDDL()}, point array<double>, cell array<int>"
    )


def _bounding_boxes(boxes_df: DataFrame, num_axes: int) -> DataFrame:
    return boxes_df.groupBy("group", "interval").agg(
        F.array(*(F.min(F.col("low")[axis]) for axis in range(num_axes))).alias("low"),
        F.array(*(F.max(F.col("high")[axis]) for axis in range(num_axes))).alias(
            "high"
        ),
    )


def find_nearby_interval_pairs(
    boxes_df: DataFrame, num_intervals: int, num_axes: int, epsilon: float
) -> DataFrame:
    """Return the ``(group, left, right)`` pairs of ``(group, interval, low, high)`` boxes at most ``epsilon`` apart.

    Intervals are numbered from 0 to ``num_intervals - 1``. Only children of nearby parent intervals are compared.
    """
    if num_intervals <= 1:
        return boxes_df.select(
            "group", F.col("interval").alias("left"), F.col("interval").alias("right")
        )
    parents_df = _bounding_boxes(
        boxes_df.withColumn(
            "interval", F.floor(F.col("interval") / _PARTS_PER_INTERVAL)
        ),
        num_axes,
    )
    pairs_df = find_nearby_interval_pairs(
        parents_df, math.ceil(num_intervals / _PARTS_PER_INTERVAL), num_axes, epsilon
    )
    for side in ("left", "right"):
        first_child = F.col(side) * _PARTS_PER_INTERVAL
        children_df = pairs_df.withColumn(
            side,
            F.explode(F.sequence(first_child, first_child + _PARTS_PER_INTERVAL - 1)),
        )
        pairs_df = children_df.join(
            boxes_df.toDF("group", side, f"{side}_low", f"{side}_high"), ["group", side]
        )
    squared_distance = _squared_box_distance(
        "left_low", "right_high"
    ) + _squared_box_distance("right_low", "left_high")
    return pairs_df.filter(
        (F.col("left") <= F.col("right")) & (squared_distance <= epsilon**2)
    ).select("group", "left", "right")


def _squared_box_distance(low_col: str, high_col: str) -> Column:
    gaps = F.zip_with(
        low_col, high_col, lambda low, high: F.greatest(low - high, F.lit(0.0))
    )
    return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)


def _join_blocks(
    rows: pa.RecordBatch, threshold: float, epsilon: float
) -> Columns | None:
    """Join two blocks, or self-join one, by bisecting until slice pairs can be pruned or are small enough to compare.

    A float32 prefilter, with a margin for rounding error, rejects most leaf pairs. The rest are verified in float64.
    """
    unit_vectors = normalize_rows(as_matrix(rows["embedding"]))
    points = as_matrix(rows["point"])
    vectors_f32 = unit_vectors.astype(np.float32)
    prefilter_threshold = threshold - (unit_vectors.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )

    @cache
    def get_bounds(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    def join_slices(left: slice, right: slice) -> Iterator[Links]:
        (left_low, left_high), (right_low, right_high) = get_bounds(
            left.start, left.stop
        ), get_bounds(right.start, right.stop)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if left.start >= right.stop or gaps @ gaps > epsilon**2:
            return
        child_pairs = list(product(_bisect_slice(left), _bisect_slice(right)))
        if len(child_pairs) > 1:
            for child_pair in child_pairs:
                yield from join_slices(*child_pair)
        elif (vectors_f32[left] @ vectors_f32[right].T).max() >= prefilter_threshold:
            left_idx, right_idx = np.nonzero(
                unit_vectors[left] @ unit_vectors[right].T >= threshold
            )
            left_idx = left_idx + left.start
            right_idx = right_idx + right.start
            yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]

    intervals = rows["interval"].to_numpy()
    split_idx = int((intervals == intervals[0]).sum())
    links = join_slices(slice(0, split_idx), slice(split_idx % len(rows), len(rows)))
    return compute_link_stats(rows["node"].to_numpy(), rows["copies"].to_numpy(), links)


def _bisect_slice(span: slice) -> list[slice]:
    mid = (span.start + span.stop) // 2
    return (
        [span]
        if span.stop - span.start <= _MAX_LEAF_ROWS
        else [slice(span.start, mid), slice(mid, span.stop)]
    )
