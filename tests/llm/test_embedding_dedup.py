"""Test the grid order join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np

from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    find_components,
    table,
)
from tillhouse.llm.embedding_dedup import (
    choose_block_size,
    find_nearby_interval_pairs,
    find_embedding_duplicates,
)
from tillhouse.sources.tables import create_local_dataframe


def brute_force_duplicates(rows):
    normalized = {}
    for idx, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            scaled = np.array(vector) / np.abs(vector).max()
            normalized[idx] = (label, len(vector)), scaled / np.linalg.norm(scaled)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    degrees = Counter(idx for edge in edges for idx in edge)
    for idx, component in find_components(range(len(rows)), edges).items():
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[idx][0], degrees[idx], min_id, min_id == rows[idx][0]


def test_links_and_components_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(5)
    scattered = rng.normal(size=(500, 8)) * [3, 2, 2, 1, 0.3, 0.1, 0.1, 0.1]
    cluster = scattered[0] + rng.normal(size=(300, 8)) * 0.2
    rows = [
        (n + 10, vector.tolist(), int(n % 10 == 3))
        for n, vector in enumerate([*scattered, *cluster])
    ]
    rows += [(900 + n, vector, 0) for n, vector in enumerate(EDGE_CASE_VECTORS * 2)]
    rows += [
        rows[7],
        rows[7],
        (None, rows[8][1], 0),
        (1, rows[9][1], None),
        (2, rows[9][1], None),
        (3, rows[9][1], 5),
    ]
    rows += [
        (4, [1e300, 2e300], 0),
        (5, [1e-300, 2e-300], 0),
        (6, [1.0] * 20, 0),
        (7, [2.0] * 19 + [2.5], 0),
    ]
    expected = Counter(brute_force_duplicates(rows))
    for block_rows in (40, 2048):
        result_df = find_embedding_duplicates(
            table(spark, rows, EMBEDDINGS_SCHEMA), grid_axes=3, block_rows=block_rows
        )
        assert Counter(map(tuple, result_df.collect())) == expected


def test_cosine_threshold_is_accurate_beyond_single_precision(spark):
    rows = []
    for label in range(40):
        base, orthogonal = np.linalg.qr(
            np.random.default_rng(label).normal(size=(64, 2))
        ).Q.T
        cosine = 0.98 + (1e-12 if label % 2 else -1e-12)
        rotated = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * label, base.tolist(), label),
            (2 * label + 1, rotated.tolist(), label),
        ]
    actual = find_embedding_duplicates(
        table(spark, rows, EMBEDDINGS_SCHEMA), block_rows=1
    ).collect()
    assert {row.vec_id: row.n_links for row in actual} == {
        vec_id: label % 2 for vec_id, _, label in rows
    }


def test_block_size_grows_with_row_count_up_to_memory_limit():
    assert [choose_block_size(num_rows, 64) for num_rows in (1, 100_000, 10**9)] == [
        2048,
        12_500,
        32_768,
    ]
    assert choose_block_size(10**9, 1024) == 4096


def test_distant_intervals_are_never_paired(spark):
    rows = [("all", n, [float(n)], [n + 0.9]) for n in range(20)]
    bounds_df = create_local_dataframe(
        spark,
        rows,
        "group string, interval long, low array<double>, high array<double>",
    )
    pairs = sorted(
        (row.left, row.right)
        for row in find_nearby_interval_pairs(bounds_df, 20, 1, 0.2).collect()
    )
    assert pairs == [(i, j) for i in range(20) for j in (i, i + 1) if j < 20]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
