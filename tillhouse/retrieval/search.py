"""Top-k similarity search over chunk embeddings by inner product.

Each task scores batches of chunks against blocks of questions by matrix multiplication and emits only its local
top-k candidates, which avoids materializing the full cross join of chunks and questions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.retrieval.vectors import as_matrix
from tillhouse.sources.scratch import materialize

TOP_K = 30
QUESTIONS_PER_BLOCK = 20_000
CHUNKS_PER_SHARD = 50_000

_SCORES_PER_PRODUCT = 2_000_000
_MAX_CELL_RANGES = 200
# Quantize scores to nine decimal places so that floating-point error does not break ties between chunks.
_SCORE_SCALE = 1e9
_TIEBREAK_COLUMNS = ("doc_id", "chunk_no")


class _TopKScorer:
    """Per-task scorer that tracks the running top ``k`` quantized scores for each question in a block."""

    def __init__(self, questions: pa.Table, k: int) -> None:
        self._ids = questions["question_id"]
        self._vectors = as_matrix(questions["embedding"])
        self._probed_cells = pc.list_flatten(questions["cells"]).to_numpy()
        self._probing = pc.list_parent_indices(questions["cells"]).to_numpy()
        self._best = np.full((len(questions), k), np.iinfo(np.int64).min)

    def candidates(self, chunks: pa.Table) -> Iterator[pa.Table]:
        """For each cell, yield the chunks that enter the running top k of a question probing that cell."""
        # Filter nulls here: a Spark filter would compute the embeddings twice if the index is not materialized.
        if chunks["embedding"].null_count:
            chunks = chunks.filter(chunks["embedding"].is_valid())
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("cell", *_TIEBREAK_COLUMNS)],
            null_placement="at_start",
        )
        for cell, offset, size in zip(
            *np.unique(chunks["cell"].to_numpy(), return_index=True, return_counts=True)
        ):
            question_indices = self._probing[self._probed_cells == cell]
            batch_size = max(_SCORES_PER_PRODUCT // size, 1)
            for start in range(0, len(question_indices), batch_size):
                yield self._score(
                    chunks.slice(offset, size),
                    question_indices[start : start + batch_size],
                )

    def _score(self, chunks: pa.Table, question_indices: np.ndarray) -> pa.Table:
        scores = self._vectors[question_indices] @ as_matrix(chunks["embedding"]).T
        quantized = np.rint(scores * _SCORE_SCALE).astype(np.int64)
        k = min(self._best.shape[1], len(chunks))
        # Chunks are already sorted by the tiebreak columns, so break ties by position.
        top_indices = np.argpartition(
            np.arange(len(chunks)) - quantized * len(chunks), k - 1, axis=1
        )[:, :k]
        top_quantized = np.take_along_axis(quantized, top_indices, axis=1)
        self._best[question_indices] = np.sort(
            np.hstack([self._best[question_indices], top_quantized]), axis=1
        )[:, k:]
        row_indices, col_indices = np.nonzero(
            top_quantized >= self._best[question_indices, :1]
        )
        chunk_indices = top_indices[row_indices, col_indices]
        return (
            chunks.drop_columns(["embedding", "cell"])
            .take(chunk_indices)
            .append_column("question_id", self._ids.take(question_indices[row_indices]))
            .append_column("score", pa.array(scores[row_indices, chunk_indices]))
            .append_column("grade", pa.array(quantized[row_indices, chunk_indices]))
        )


def similarity_top_k(
    index: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Find the exact top ``k`` chunks per ``(question_id, embedding)``, breaking ties by ``doc_id`` and ``chunk_no``.

    Returns ``question_id``, a 1-based ``position``, all index columns except the embedding, and ``score``. Questions
    and chunks with a null embedding are ignored.
    """
    flat_index = index.withColumn("cell", F.lit(0))
    return search_cells(
        flat_index, questions.withColumn("cells", F.lit([0])), k, questions_per_block
    )


def search_cells(
    index: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
) -> DataFrame:
    """Like :func:`similarity_top_k`, but score each question only against chunks whose ``cell`` is in its ``cells``.

    If the questions fit in one block, they are broadcast to avoid shuffling the index. Otherwise both sides are
    shuffled into tiles of bounded size.
    """
    valid_questions = questions.select("question_id", "embedding", "cells").filter(
        F.isnotnull("embedding")
    )
    payload_schema = index.drop("embedding", "cell").schema
    schema = StructType(
        [*payload_schema, valid_questions.schema["question_id"]]
    ).toNullable()
    schema = schema.add("score", "double").add("grade", "long")

    block = valid_questions.limit(questions_per_block + 1).toArrow()
    if 0 < len(block) <= questions_per_block:
        candidates = _search_with_broadcast(index, block, k, schema)
    else:
        candidates = _search_in_tiles(
            index, materialize(valid_questions), k, questions_per_block, schema
        )
    hits = top_k_per_group(
        candidates,
        ["question_id"],
        [F.desc("grade"), *_TIEBREAK_COLUMNS],
        k,
        "position",
    )
    return hits.select("question_id", "position", *payload_schema.names, "score")


def _search_with_broadcast(
    chunks: DataFrame, block: pa.Table, k: int, schema: StructType
) -> DataFrame:
    broadcast_block = chunks.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TopKScorer(broadcast_block.value, k)
        for batch in batches:
            for candidates in scorer.candidates(pa.Table.from_batches([batch])):
                yield from candidates.to_batches()

    probed_cells = np.unique(pc.list_flatten(block["cells"]).to_numpy())
    return chunks.filter(_in_cell_ranges(probed_cells)).mapInArrow(
        search_partition, schema
    )


def _in_cell_ranges(cells: np.ndarray) -> Column:
    """Build a range predicate that matches all of the sorted ``cells``, and possibly others.

    Parquet can skip pages on range predicates, but not on a long ``IN`` list.
    """
    if not len(cells):
        return F.lit(False)
    gaps = np.diff(cells)
    widest_gap_indices = np.argsort(-gaps)[
        : min(np.count_nonzero(gaps > 1), _MAX_CELL_RANGES - 1)
    ]
    ranges = np.split(cells, np.sort(widest_gap_indices) + 1)
    return F.expr(
        " OR ".join(
            f"cell BETWEEN {cell_range[0]} AND {cell_range[-1]}"
            for cell_range in ranges
        )
    )


def _search_in_tiles(
    chunks: DataFrame,
    questions: DataFrame,
    k: int,
    questions_per_block: int,
    schema: StructType,
) -> DataFrame:
    """Search each cell in tiles, pairing shards of its chunks with blocks of its questions to bound task size."""

    def count_buckets(df: DataFrame, rows_per_bucket: int, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_bucket).alias(alias)
        )

    def hash_bucket(count_col: str, *key_cols: str) -> Column:
        return F.pmod(F.xxhash64(*key_cols), count_col)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    probes = questions.withColumn("cell", F.explode("cells")).withColumn(
        "cells", F.array("cell")
    )
    sizes = count_buckets(chunks, CHUNKS_PER_SHARD, "shards").join(
        count_buckets(probes, questions_per_block, "blocks"), "cell"
    )
    lookups = [Lookup(materialize(sizes), ["cell"])]
    shards = join_lookups(chunks, lookups, "inner").select(
        *chunks.columns,
        hash_bucket("shards", *_TIEBREAK_COLUMNS).alias("shard"),
        explode_buckets("blocks").alias("block"),
    )
    blocks = join_lookups(probes, lookups, "inner").select(
        *probes.columns,
        explode_buckets("shards").alias("shard"),
        hash_bucket("blocks", "question_id").alias("block"),
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        candidates = (
            _TopKScorer(block, k).candidates(shard.drop_columns(["shard", "block"]))
            if shard and block
            else []
        )
        return pa.concat_tables(list(candidates) or [empty_table])

    tile_keys = ["cell", "shard", "block"]
    return (
        shards.groupBy(tile_keys)
        .cogroup(blocks.groupBy(tile_keys))
        .applyInArrow(search_tile, schema)
    )
