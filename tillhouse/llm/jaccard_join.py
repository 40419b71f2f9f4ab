"""Self-join of documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Documents with identical shingle sets are collapsed into one node. Nodes that share a MinHash band are candidates.
2. Each candidate pair's signatures are compared incrementally. The pair is pruned once the posterior probability that
   it meets the threshold falls below the tolerance. This step shuffles only signatures.
3. Texts are fetched for the remaining pairs, and their exact similarity is computed.

Skewed LSH buckets are split into tiles that are compared in parallel. A pair counts only in its first matching band.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import minhash
from tillhouse.llm.batches import Columns, map_groups, split_batches_by_text_size
from tillhouse.llm.columns import document_key, text_or_empty
from tillhouse.llm.frames import join_decisions, replicate_to_tiles, unpack_row_struct
from tillhouse.llm.links import LINK_STATS_SCHEMA, summarize_links, compute_link_stats
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import Materializer, intermediates, materialize

_TILE_KEYS = ["band", "bucket", "low_slice", "high_slice"]
_CANDIDATE_SCHEMA = "band int, bucket long, low_slice long, high_slice long, slice long, node long, partners binary"
_BANDS_PER_STEP = 4


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Jaccard join settings. The defaults give a false negative rate of about 1 in 95,000 exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6
    slice_documents: int = 512
    slice_shingles: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word."
            )


def find_similar_documents(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster documents ``(doc_id, text)`` by linking pairs whose similarity meets the threshold.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its connected component), ``n_links``
    (the number of other rows linked directly) and ``kept`` (whether the row is its cluster's representative).

    Texts are tokenized on whitespace and compared case-insensitively, without truncation. A text shorter than a shingle
    matches only the same sequence of words, and a null or blank text matches nothing. Duplicate rows count as ordinary
    copies and share the same ``kept`` value. Null ids sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    return _cluster_documents(documents, join).select(
        F.col("doc.id").alias("doc_id"),
        F.col("leader.id").alias("class_id"),
        "n_links",
        (F.col("doc") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_similar_documents` cluster, with all its columns.

    Rows with the same id and text are also deduplicated.
    """
    representatives = (
        _cluster_documents(documents, join)
        .filter(F.col("doc") == F.col("leader"))
        .select("doc")
    )
    retained = join_decisions(documents, document_key(), representatives, "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return unpack_row_struct(
        retained.withColumn("repeat", row_number).filter("repeat = 1")
    )


def _cluster_documents(documents: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return a materialized DataFrame with one ``(doc, leader, n_links)`` row per input row."""
    texts = documents.select(document_key().alias("doc"), text_or_empty().alias("text"))
    with intermediates(documents.sparkSession) as materializer:
        signatures = materializer(
            _compute_signatures(repartition_for_parallelism(texts), join)
        )
        non_empty = signatures.filter("shingles > 0")
        distinct_sets = non_empty.groupBy("fingerprint", "shingles").agg(
            F.first("signature").alias("signature"),
            F.min("doc").alias("first"),
            F.count("*").alias("copies"),
        )
        nodes = materializer(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )
        candidates = materializer(
            _prune_candidates(_build_candidate_tiles(nodes, join, materializer), join)
        )
        link_summary = materializer(
            summarize_links(
                nodes,
                _verify(candidates, nodes, texts, join, materializer),
                materializer,
            )
        )
        clustered = join_lookups(
            non_empty, [Lookup(link_summary, ["fingerprint"])], "inner"
        ).select("doc", "leader", "n_links")
        return materialize(
            clustered.union(
                signatures.filter("shingles = 0").select("doc", "doc", F.lit(0))
            )
        )


def _compute_signatures(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set fingerprint and MinHash signature."""
    multipliers = minhash.generate_permutations(
        join.bands * join.band_values, join.seed
    )

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            shingle_sets = [
                minhash.shingle_set(text, join.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash.compute_signature(shingles, multipliers)
                        for shingles in shingle_sets
                    ],
                }
            )

    key_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc {key_type}, shingles long, fingerprint binary, signature binary",
    )


def _build_candidate_tiles(
    nodes: DataFrame, join: JaccardJoinConfig, materializer: Materializer
) -> DataFrame:
    """Replicate each node that shares an LSH bucket, along with its signature, to every tile that compares it."""
    buckets = minhash.band_buckets(join.bands, join.band_values)
    banded = nodes.select(
        "node", "shingles", F.posexplode(buckets).alias("band", "bucket")
    )
    num_slices = F.ceil(
        F.greatest(
            F.count("*") / join.slice_documents, F.sum("shingles") / join.slice_shingles
        )
    )
    bucket_sizes = banded.groupBy("band", "bucket").agg(
        F.count("*").alias("nodes"), num_slices.alias("slices")
    )
    shared_buckets = materializer(bucket_sizes.filter("nodes > 1").drop("nodes"))
    members = banded.drop("shingles").join(
        shared_buckets.hint("shuffle_hash"), ["band", "bucket"]
    )
    with_signatures = members.join(
        nodes.select("node", "shingles", "signature"), "node"
    )
    tiled = replicate_to_tiles(
        with_signatures, "node", ("slice", F.col("slices")), ("other", F.col("slices"))
    )
    tile_cols = {
        "low_slice": F.least("slice", "other"),
        "high_slice": F.greatest("slice", "other"),
    }
    return tiled.withColumns(tile_cols).drop("slices", "other")


def _prune_candidates(tiles: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Prune each tile's pairs and return the remaining nodes, each with a bitmask of the later nodes it pairs with."""
    band_ranges = [
        (start, min(start + _BANDS_PER_STEP, join.bands))
        for start in range(0, join.bands, _BANDS_PER_STEP)
    ]
    required_matches = [
        minhash.min_required_matches(
            stop * join.band_values, join.threshold, join.tolerance
        )
        for _, stop in band_ranges
    ]

    def prune_tile(tile: pa.RecordBatch) -> Columns | None:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), minhash.SIGNATURE_TYPE
        )
        signatures = signatures.reshape(len(tile), join.bands, join.band_values)
        tile_band = tile["band"][0].as_py()
        left, right = _filter_pairs_by_size(tile, join.threshold)
        matches = np.zeros(len(left), np.int64)
        for (start, stop), min_matches in zip(band_ranges, required_matches):
            band_matches = (
                signatures[left, start:stop] == signatures[right, start:stop]
            ).sum(axis=2)
            matches += band_matches.sum(axis=1)
            matched_earlier_band = (
                band_matches[:, : max(tile_band - start, 0)] == join.band_values
            ).any(axis=1)
            is_candidate = (matches >= min_matches) & ~matched_earlier_band
            if not is_candidate.any():
                return None
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        candidate_indices = np.union1d(left, right)
        adjacency = np.zeros(
            (len(candidate_indices), len(candidate_indices)), dtype=bool
        )
        adjacency[
            np.searchsorted(candidate_indices, left),
            np.searchsorted(candidate_indices, right),
        ] = True
        masks = [mask.tobytes() for mask in np.packbits(adjacency, axis=1)]
        rows = tile.take(candidate_indices)
        return {name: rows[name] for name in [*_TILE_KEYS, "slice", "node"]} | {
            "partners": masks
        }

    return map_groups(
        tiles, _TILE_KEYS, ["slice", "node"], prune_tile, _CANDIDATE_SCHEMA
    )


def _filter_pairs_by_size(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs assigned to a tile whose shingle count ratio meets the threshold."""
    is_diagonal = tile["low_slice"][0] == tile["high_slice"][0]
    sides = np.arange(len(tile)) if is_diagonal else tile["slice"].to_numpy()
    left, right = np.nonzero(sides[:, None] < sides)
    sizes = tile["shingles"].to_numpy()
    passes_size_filter = (
        np.minimum(sizes[left], sizes[right]) / np.maximum(sizes[left], sizes[right])
        >= threshold
    )
    return left[passes_size_filter], right[passes_size_filter]


def _verify(
    candidates: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    join: JaccardJoinConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return link statistics for the candidate pairs whose exact similarity meets the threshold."""
    candidate_docs = nodes.join(candidates, "node", "left_semi").select(
        "node", "copies", F.col("first").alias("doc")
    )
    candidate_texts = materializer(
        texts.join(candidate_docs.hint("shuffle_hash"), "doc")
        .drop("doc")
        .dropDuplicates(["node"])
    )
    verify = partial(_verify_tile, join=join)
    return map_groups(
        candidates.join(candidate_texts, "node"),
        _TILE_KEYS,
        ["slice", "node"],
        verify,
        LINK_STATS_SCHEMA,
    )


def _verify_tile(tile: pa.RecordBatch, join: JaccardJoinConfig) -> Columns | None:
    shingle_sets = [
        minhash.shingle_set(text.as_py(), join.shingle_words) for text in tile["text"]
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, flat_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_ids = np.split(flat_ids, np.cumsum(sizes)[:-1])
    masks = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    adjacency = np.unpackbits(masks, axis=1, count=len(tile))
    in_current_set = np.zeros(len(vocabulary), dtype=bool)
    for i in np.flatnonzero(adjacency.any(axis=1)):
        neighbors = np.flatnonzero(adjacency[i])
        in_current_set[shingle_ids[i]] = True
        intersection_sizes = np.array(
            [
                np.count_nonzero(in_current_set[shingle_ids[j]])
                for j in neighbors.tolist()
            ]
        )
        in_current_set[shingle_ids[i]] = False
        adjacency[i, neighbors] = (
            intersection_sizes / (sizes[i] + sizes[neighbors] - intersection_sizes)
            >= join.threshold
        )
    return compute_link_stats(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), [np.nonzero(adjacency)]
    )
