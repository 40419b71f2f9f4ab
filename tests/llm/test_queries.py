"""Test the corpus jobs on the sample tables with production settings. The jobs run concurrently."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import reference_token_ids
from tests.llm.test_mixing import reference_targets
from tests.llm.test_neighbours import brute_force_knn
from tests.llm.test_secret_scan import reference_secret_spans
from tests.support import assert_same_rows, run_sql
from tillhouse.llm import queries, queries_sql
from tillhouse.threads import map_concurrently

JOBS = [
    queries.secret_spans,
    queries.embedding_duplicates,
    queries.similar_documents,
    queries.deduplicated_lines,
    queries.packed_sequences,
    queries.source_mix,
    queries.toxicity_scores,
    queries.nearest_neighbours,
    queries.token_files,
    queries.balanced_shards,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return dict(
        zip(
            JOBS,
            map_concurrently(
                spark, lambda job: job(spark.newSession(), data_dir).collect(), JOBS
            ),
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        run_sql(
            data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        )
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (queries.embedding_duplicates, queries_sql.COSINE_COMPONENTS),
        (queries.similar_documents, queries_sql.JACCARD_CLASSES),
    ],
    ids=["cosine", "jaccard"],
)
def test_similarity_joins_match_reference_sql(results, data_dir, job, query):
    assert_same_rows(
        results[job], run_sql(data_dir, query, list(results[job][0].asDict()))
    )


def test_secret_digests_match_regex_reference(results, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = reference_secret_spans(text, with_names=True)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    assert_same_rows([row[:5] for row in results[queries.secret_spans]], expected)


def test_line_dedup_leaves_unique_lines_and_drops_only_exact_or_near_duplicates(
    results, texts
):
    rows = results[queries.deduplicated_lines]
    kept_lines = [
        line.strip()
        for row in rows
        for line in (row.text or "").split("\n")
        if line.strip()
    ]
    distinct_lines = {
        line.strip()
        for text in texts.values()
        for line in text.split("\n")
        if line.strip()
    }
    assert (
        len(kept_lines)
        == len(set(kept_lines))
        == len(distinct_lines) - sum(row.n_similar for row in rows)
    )


def test_packing_preserves_all_tokens_with_under_one_percent_padding(results, texts):
    chunks = results[queries.packed_sequences]
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            checksum(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text, 0)) for doc_id, text in texts.items()
        )
        for start in range(0, len(ids), 1024)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert max(chunk.offset + chunk.length for chunk in chunks) == 1024
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_each_source_is_within_half_a_document_of_its_target(results):
    rows = results[queries.source_mix]
    for source, target in reference_targets(
        {row.source: row.source_size for row in rows}
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_toxicity_model_meets_f1_threshold_on_holdout_set(results, data_dir):
    labels = dict(run_sql(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = results[queries.toxicity_scores]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(results, data_dir):
    vectors = np.array(
        [
            vector
            for (vector,) in run_sql(
                data_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 100)
        for vec_id in brute_force_knn(vectors, query_id)
    }
    actual = {(row.query_id, row.vec_id) for row in results[queries.nearest_neighbours]}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_token_files_round_trip_all_documents_in_order(results, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = reference_token_ids(text, 2)
        expected.append((doc_id, offset, len(ids), checksum(ids)))
        offset += len(ids)
    assert_same_rows(results[queries.token_files], expected)


def test_shard_sizes_are_within_one_document_of_mean(results, texts):
    rows = results[queries.balanced_shards]
    sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for row in rows:
        sizes[row.shard] += row.size
    assert all(
        abs(sizes[shard] - sizes.total() / 16) <= max(row.size for row in rows)
        for shard in range(16)
    )
