"""Helpers that split and regroup Arrow batches to bound memory usage in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TEXT_BYTES_PER_BATCH = 8 << 20
_MAX_BUFFERED_ROWS = 20_000

Columns = dict[str, Sequence | np.ndarray | pa.Array]


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *split_points, len(batch)])
            if stop > start
        )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
    combine: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``sort_keys``. ``func`` returns the result columns, or None.

    This is ``applyInArrow`` optimized for many small groups, which share Arrow batches here. Callers must bound the
    group size and ensure that ``group_keys`` are non-null. ``combine`` can pre-aggregate the results of several groups
    within a task, and must be safe to apply repeatedly.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, rows_added = [], 0
        for columns in filter(
            None, map(func, _iter_sorted_groups(batches, group_keys))
        ):
            buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            rows_added += len(buffer[-1])
            if rows_added >= _MAX_BUFFERED_ROWS:
                buffer = [combine(pa.concat_batches(buffer))]
                rows_added = 0
                if len(buffer[0]) >= _MAX_BUFFERED_ROWS:
                    yield buffer.pop()
        if buffer:
            yield combine(pa.concat_batches(buffer))

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *sort_keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    chunks, current_key = [], None
    for batch in filter(len, batches):
        key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in group_keys]
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            chunk_key = [column[start] for column in key_columns]
            if chunks and chunk_key != current_key:
                yield pa.concat_batches(chunks) if chunks[1:] else chunks[0]
                chunks = []
            chunks.append(batch.slice(start, stop - start))
            current_key = chunk_key
    if chunks:
        yield pa.concat_batches(chunks)
