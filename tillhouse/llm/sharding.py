"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash and then by id, which randomizes the corpus order and makes identical texts adjacent.
Each pass computes the exact cumulative bytes below a set of probe keys, and the next pass subdivides the bins around
any boundary that is still outside the tolerance. These passes read only keys and sizes. The documents themselves are
shuffled once, directly to their target partitions.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arrays import literal_array, count_at_most
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.frames import unpack_row_struct
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources.scratch import intermediates

# Sort keys are 128-bit hex strings: the text hash in the high bits and the id in the low bits.
_KEY_DIGITS = 32
_ID_BITS = 64
_PROBES_PER_BOUNDARY = 32
# Boundaries within a shard only balance tasks, so they may be off by this fraction of a task's bytes.
_TASK_TOLERANCE = 0.25


class _Bin(NamedTuple):
    """A histogram bin between two probes: its min and max keys, and the cumulative bytes and rows before it."""

    first: int
    last: int
    bytes_below: int
    rows_below: int


def document_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    documents: DataFrame, shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within that shard to each ``(doc_id, text, ...)`` row.

    Each shard's byte size is within ``tolerance`` of the mean, or as close as possible without splitting documents; a
    very long document or a small table may leave shards empty. Identical texts share a shard unless they must be
    separated to meet the tolerance. The number of tasks is based on the session's shuffle partition count, and the
    result does not depend on the input partitioning.

    Null text is treated as empty and a null id as the largest id. Rows with the same id and text get adjacent slots.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty result.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance cannot be negative."
        )
    spark = documents.sparkSession
    tasks_per_shard = math.ceil(get_shuffle_partitions(spark) / shards)
    with intermediates(spark) as materialize:
        keys = materialize(
            documents.select(_sort_key().alias("key"), document_bytes().alias("bytes"))
        )
        starts = _find_boundaries(keys, shards, tasks_per_shard, tolerance)
    slot_offsets = [
        start.rows_below - starts[i - i % tasks_per_shard].rows_below
        for i, start in enumerate(starts)
    ]
    keyed = documents.select(F.struct("*").alias("row"), _sort_key().alias("key"))
    with_task = keyed.withColumn(
        "task", _bin_index([start.first for start in starts[1:]])
    )
    row_index = F.row_number().over(Window.partitionBy("task").orderBy("key")) - 1
    indexed = with_task.repartitionById(len(starts), F.col("task")).withColumn(
        "place", row_index
    )
    slot = literal_array(slot_offsets, "long")[F.col("task")] + F.col("place")
    return unpack_row_struct(
        indexed,
        {"shard": F.floor(F.col("task") / tasks_per_shard).cast("int"), "slot": slot},
    )


def write_shards(
    documents: DataFrame, folder: str, shards: int, tolerance: float = 0.01
) -> None:
    """Write the output of :func:`shard_documents` to a new folder as Parquet, partitioned by shard."""
    shard_documents(documents, shards, tolerance).write.partitionBy("shard").parquet(
        folder
    )


def _sort_key() -> Column:
    unsigned_id = F.coalesce(
        F.col("doc_id").cast("long"), F.lit(2**63 - 1)
    ).bitwiseXOR(F.lit(-(2**63)))
    key_parts = F.xxhash64(text_or_empty()), unsigned_id
    return F.concat(*(F.lpad(F.hex(part), _KEY_DIGITS // 2, "0") for part in key_parts))


def _bin_index(probes: Sequence[int]) -> Column:
    """Return the number of sorted probes less than or equal to the row's ``key``."""
    hex_probes = [
        f"{probe:0{_KEY_DIGITS}X}" for probe in probes if probe < 16**_KEY_DIGITS
    ]
    return count_at_most(hex_probes, "string", F.col("key"))


def _compute_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_Bin]:
    """Return the non-empty bins between the probes, followed by an empty sentinel bin above all keys."""
    binned = keys.groupBy(_bin_index(probes).alias("bin"))
    bin_stats = binned.agg(
        F.min("key"), F.max("key"), F.sum("bytes"), F.count("*")
    ).collect()
    bins, bytes_below, rows_below = [], 0, 0
    for _, min_key, max_key, byte_count, row_count in sorted(bin_stats):
        bins.append(_Bin(int(min_key, 16), int(max_key, 16), bytes_below, rows_below))
        bytes_below = bytes_below + byte_count
        rows_below = rows_below + row_count
    return [*bins, _Bin(16**_KEY_DIGITS, 16**_KEY_DIGITS, bytes_below, rows_below)]


def _generate_probes(min_key: int, max_key: int, count: int) -> set[int]:
    """Return evenly spaced keys in ``(min_key, max_key]``, aligned to text hashes unless the range has only one hash."""
    shift = _ID_BITS if min_key >> _ID_BITS != max_key >> _ID_BITS else 0
    low, high = min_key >> shift, max_key >> shift
    return {(high - (high - low) * step // count) << shift for step in range(count)}


def _refine_bins(
    keys: DataFrame, bins: list[_Bin], targets: Sequence[float], max_error: float
) -> tuple[list[_Bin], list[_Bin]]:
    """Split bins until one starts within ``max_error`` bytes of each target, if possible. Return (nearest, all bins)."""
    while True:
        byte_offsets = [bin_.bytes_below for bin_ in bins]
        nearest, probes = [], set()
        for target in targets:
            index = bisect_right(byte_offsets, target) - 1
            nearest.append(
                min(
                    bins[index : index + 2],
                    key=lambda bin_: abs(bin_.bytes_below - target),
                )
            )
            if (
                abs(nearest[-1].bytes_below - target) > max_error
                and bins[index].first < bins[index].last
            ):
                probes |= _generate_probes(
                    bins[index].first, bins[index].last, _PROBES_PER_BOUNDARY
                )
        if not probes:
            return nearest, bins
        bins = _compute_histogram(keys, sorted(probes | {bin_.first for bin_ in bins}))


def _find_boundaries(
    keys: DataFrame, shards: int, tasks_per_shard: int, tolerance: float
) -> list[_Bin]:
    """Return each task's starting bin. Shard boundaries are computed first, so they do not depend on the task count."""
    bins = _compute_histogram(
        keys,
        sorted(_generate_probes(0, 16**_KEY_DIGITS - 1, shards * _PROBES_PER_BOUNDARY)),
    )
    mean_bytes = bins[-1].bytes_below / shards
    boundaries, bins = _refine_bins(
        keys,
        bins,
        [mean_bytes * shard for shard in range(shards + 1)],
        mean_bytes * tolerance / 2,
    )
    targets = [
        start.bytes_below
        + (stop.bytes_below - start.bytes_below) * task / tasks_per_shard
        for start, stop in zip(boundaries, boundaries[1:])
        for task in range(tasks_per_shard)
    ]
    return _refine_bins(
        keys, bins, targets, mean_bytes / tasks_per_shard * _TASK_TOLERANCE
    )[0]
