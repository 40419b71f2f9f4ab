"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

Each vector is hashed to one cell per table, and each query to the cells it probes. A cell is searched exactly by one
task, or by several if it is skewed, and each task emits only its top candidates per query. Results from the first
table set a search radius for each query, which prunes candidates from the remaining tables. The number of cells scales
with the data. The number of probes is tuned by measuring recall against brute force on a sample of the queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, map_groups
from tillhouse.llm.cross_polytope import CrossPolytopeHash
from tillhouse.llm.frames import bounded_sample, replicate_to_tiles
from tillhouse.llm.vectors import as_matrix, is_finite_nonzero, most_common_dimension
from tillhouse.sources.scratch import Materializer, intermediates, materialize

_CELL_KEYS = ["width", "table", "cell"]
_MAX_PROBES = 512
_PROBES_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 14
# Well above the relative error of a squared distance computed from a matrix product.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LshSearchConfig:
    """Configuration for the LSH index.

    Each cell holds about ``cell_rows`` vectors, and a task compares up to roughly ``slice_rows`` queries with as many
    vectors at a time. Probes, and then tables if needed, are added until a sample of at most ``tuning_queries``
    queries reaches ``target_recall``. If ``most_tables`` tables are not enough, the search falls back to brute force.
    """

    tables: int = 8
    most_tables: int = 64
    cell_rows: int = 128
    target_recall: float = 0.97
    tuning_queries: int = 200
    slice_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    search: LshSearchConfig = LshSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors by Euclidean distance, or all if there are fewer.

    Both inputs have the schema ``(vec_id, embedding)``, and a query never matches a vector with its own id. The result
    is ``(query_id, rank, vec_id, score)``, ranked from 1 by distance with ties broken by the smaller id. The score is
    the exact distance in double precision. A query falls back to brute force if its cells hold fewer than ``k``
    vectors, and all queries do if hashing cannot reach the target recall.

    Rows are dropped if their id is null, or their vector is null, empty, zero or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Rows with the same id are deduplicated, keeping the smallest
    distance. Other columns are ignored, and empty input returns an empty result.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    with intermediates(vectors.sparkSession) as checkpoint:
        queries = checkpoint(queries)
        tuned = _tune_index(
            vectors, queries, k, _fit_hashes(vectors, search), search, checkpoint
        )
        if tuned is None:
            return materialize(
                _search_brute_force(vectors, queries, k, search.slice_rows, checkpoint)
            )
        hashes, num_probes = tuned
        vector_cells = _explode_cells(checkpoint(_add_hash_cells(vectors, hashes, 1)))
        query_cells = _explode_cells(
            checkpoint(_add_hash_cells(queries, hashes, num_probes))
        )
        hits = checkpoint(
            _search_tables(vector_cells, query_cells, k, search.slice_rows, checkpoint)
        )
        complete_query_ids = hits.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = checkpoint(
            queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not incomplete_queries.isEmpty():
            fallback_hits = _search_brute_force(
                vectors, incomplete_queries, k, search.slice_rows, checkpoint
            )
            hits = hits.join(complete_query_ids, "query_id", "left_semi").union(
                fallback_hits
            )
        return materialize(hits)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, slice_rows: int = 1024
) -> DataFrame:
    """Compute the exact result that :func:`nearest_neighbours` approximates, using a tiled brute-force search."""
    with intermediates(vectors.sparkSession) as checkpoint:
        return materialize(
            _search_brute_force(
                _select_valid_vectors(vectors),
                _select_valid_vectors(queries),
                k,
                slice_rows,
                checkpoint,
            )
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & is_finite_nonzero(F.col("embedding"))
    )
    return valid_df.select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )


def _fit_hashes(vectors: DataFrame, search: LshSearchConfig) -> CrossPolytopeHash:
    """Fit mean-centred hashes. Centring preserves distances and spreads out vectors with similar directions."""
    centre = np.zeros(most_common_dimension(vectors))
    count = 1
    components = vectors.filter(F.col("width") == len(centre)).select(
        F.posexplode("embedding").alias("axis", "value")
    )
    for axis, mean, count in (
        components.groupBy("axis").agg(F.avg("value"), F.count("*")).collect()
    ):
        centre[axis] = mean
    bits = max(
        round(math.log2(count / search.cell_rows)), (len(centre) - 1).bit_length() + 1
    )
    return CrossPolytopeHash(centre, search.tables, bits, search.seed)


def _tune_index(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashes: CrossPolytopeHash,
    search: LshSearchConfig,
    checkpoint: Materializer,
) -> tuple[CrossPolytopeHash, int] | None:
    """Return the hashes and the minimum probes per table that reach the target recall on a sample of the queries.

    Returns None if the target is unreachable: a neighbour opposite its query about the mean is in the last cell probed.
    """
    sample = checkpoint(bounded_sample(queries, search.tuning_queries))
    ground_truth = checkpoint(
        _search_brute_force(vectors, sample, k, search.slice_rows, checkpoint)
    )
    truth_with_queries = ground_truth.join(
        sample.selectExpr("vec_id AS query_id", "embedding AS query"), "query_id"
    )
    # Safe to broadcast: at most k rows per sampled query.
    pairs = (
        vectors.join(F.broadcast(truth_with_queries), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    if not len(pairs):
        return hashes, 1
    query_matrix, neighbour_matrix = (
        as_matrix(pairs[column].combine_chunks(), len(hashes.centre))
        for column in ("query", "embedding")
    )
    num_probes, target_recall = 16, min(search.target_recall, 1)
    while True:
        collisions = [
            hashes.probes(query_matrix, table, num_probes)
            == hashes.probes(neighbour_matrix, table, 1)
            for table in range(hashes.tables)
        ]
        recall = np.logical_or.accumulate(np.any(collisions, axis=0), axis=1).mean(
            axis=0
        )
        if recall[-1] >= target_recall:
            return hashes, 1 + int(np.argmax(recall >= target_recall))
        if num_probes < _MAX_PROBES:
            num_probes *= 2
        elif hashes.tables < search.most_tables:
            hashes = replace(hashes, tables=min(2 * hashes.tables, search.most_tables))
        else:
            return None


def _add_hash_cells(
    df: DataFrame, hashes: CrossPolytopeHash, num_probes: int
) -> DataFrame:
    """Add a ``cells`` column listing each row's ``num_probes`` nearest cells in every hash table."""

    def add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = max(_PROBES_PER_BATCH // (num_probes * hashes.tables), 1)
        for batch in (
            input_batch.slice(start, batch_size)
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            matrix = as_matrix(batch["embedding"], len(hashes.centre))
            cells = np.stack(
                [
                    hashes.probes(matrix, table, num_probes)
                    for table in range(hashes.tables)
                ],
                axis=1,
            )
            nested = pa.array(cells.ravel())
            for size in reversed(cells.shape[1:]):
                nested = pa.ListArray.from_arrays(
                    np.arange(0, len(nested) + 1, size, dtype=np.int32), nested
                )
            yield batch.append_column("cells", nested)

    return df.mapInArrow(
        add_cells, f"{df.schema.toNullable().toDDL()}, cells array<array<long>>"
    )


def _explode_cells(hashed_df: DataFrame) -> DataFrame:
    by_table = hashed_df.select(
        "vec_id", "embedding", "width", F.posexplode("cells").alias("table", "cell")
    )
    return by_table.withColumn("cell", F.explode("cell"))


def _search_brute_force(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    slice_rows: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each query's exact top ``k`` by assigning all rows to one cell, which is tiled like any skewed cell."""
    single_cell = {"table": F.lit(0), "cell": F.lit(0)}
    return _search_cells(
        vectors.withColumns(single_cell),
        queries.withColumns(single_cell),
        k,
        slice_rows,
        checkpoint,
    )


def _search_tables(
    vector_cells: DataFrame,
    query_cells: DataFrame,
    k: int,
    slice_rows: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Search the first hash table, then use each query's ``k``-th distance as its search radius in the others."""
    is_first_table = F.col("table") == 0
    first_hits = checkpoint(
        _search_cells(
            vector_cells.filter(is_first_table),
            query_cells.filter(is_first_table),
            k,
            slice_rows,
            checkpoint,
        )
    )
    radii = first_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS radius"
    )
    bounded_queries = query_cells.filter(~is_first_table).join(radii, "vec_id", "left")
    remaining_hits = _search_cells(
        vector_cells.filter(~is_first_table), bounded_queries, k, slice_rows, checkpoint
    )
    return _rank_top_k(first_hits.union(remaining_hits), k)


def _search_cells(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    slice_rows: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors among those in its cells, limited to its ``radius`` if set."""
    is_query = F.col("is_query")
    combined = vectors.withColumns(
        {"is_query": F.lit(False), "radius": F.lit(None).cast("double")}
    ).unionByName(queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True)
    slice_counts = combined.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count_if(~is_query) / slice_rows).alias("vector_slices"),
        F.ceil(F.count_if(is_query) / slice_rows).alias("query_slices"),
    )
    matched = combined.join(
        checkpoint(slice_counts.filter("vector_slices > 0 AND query_slices > 0")),
        _CELL_KEYS,
    )
    vector_slice = ("vector_slice", F.col("vector_slices"))
    query_slice = ("query_slice", F.col("query_slices"))
    tiles = replicate_to_tiles(
        matched.filter(~is_query), "vec_id", vector_slice, query_slice
    ).unionByName(
        replicate_to_tiles(
            matched.filter(is_query), "vec_id", query_slice, vector_slice
        )
    )
    tile_keys = [*_CELL_KEYS, "vector_slice", "query_slice"]
    schema = "query_id long, vec_id long, score double"
    rerank = partial(_rerank, k=k)
    combine = partial(_top_k_per_query, k=k)
    hits = map_groups(
        tiles.drop("vector_slices", "query_slices"),
        tile_keys,
        ["is_query"],
        rerank,
        schema,
        combine,
    )
    return _rank_top_k(hits, k)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _rerank(tile: pa.RecordBatch, k: int) -> Columns | None:
    """Return the top ``k`` ids per query in a tile: select candidates by matrix product, then score them exactly."""
    matrix = as_matrix(tile["embedding"])
    ids = tile["vec_id"].to_numpy()
    num_vectors = tile["is_query"].false_count
    if num_vectors in (0, len(tile)):
        return None
    sq_norms = np.square(matrix).sum(axis=1)
    approx_sq_distances = (
        sq_norms[num_vectors:, None]
        + sq_norms[:num_vectors]
        - 2 * matrix[num_vectors:] @ matrix[:num_vectors].T
    )
    is_self_match = ids[num_vectors:, None] == ids[:num_vectors]
    approx_sq_distances[is_self_match] = np.inf
    cutoff_idx = (
        min(k + num_vectors - len(np.unique(ids[:num_vectors])), num_vectors) - 1
    )
    radii = tile["radius"][num_vectors:].fill_null(np.inf).to_numpy()
    bound = (
        np.minimum(
            np.partition(approx_sq_distances, cutoff_idx, axis=1)[:, cutoff_idx],
            radii**2,
        )
        + _ROUNDING_TOLERANCE * sq_norms.max()
    )
    query_idx, vector_idx = np.nonzero(
        (approx_sq_distances <= bound[:, None]) & ~is_self_match
    )
    query_idx += num_vectors
    chunks = np.array_split(
        np.arange(len(query_idx)), 1 + len(query_idx) // _PAIRS_PER_BATCH
    )
    scores = np.concatenate(
        [
            np.linalg.norm(matrix[query_idx[chunk]] - matrix[vector_idx[chunk]], axis=1)
            for chunk in chunks
        ]
    )
    order = np.lexsort((ids[vector_idx], scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx) <= cutoff_idx
    ]
    return {
        "query_id": ids[query_idx[top_idx]],
        "vec_id": ids[vector_idx[top_idx]],
        "score": scores[top_idx],
    }


def _top_k_per_query(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Deduplicate a batch of hits and keep the ``k`` nearest ids per query."""
    query_ids, vec_ids, scores = (column.to_numpy() for column in hits.columns)
    order = np.lexsort((vec_ids, scores, query_ids))
    _, first_idx = np.unique(
        np.column_stack([query_ids, vec_ids])[order], axis=0, return_index=True
    )
    order = order[np.sort(first_idx)]
    return hits.take(
        order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
    )
