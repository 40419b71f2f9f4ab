"""Test sequence packing for lossless round trips, plan optimality and padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, reference_token_ids
from tillhouse.llm.packing import fill_sequences, pack_documents
from tillhouse.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_packs,
)
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tokens import tokenizer_path


def test_packs_each_token_once_into_dense_contiguous_sequences(spark):
    rng = random.Random(2)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                *(generate_text(n, rng.randint(1, 70)) for n in range(300)),
            ]
        )
    )
    rows += [rows[20], (None, "no id")]
    chunks_df = pack_documents(
        table(spark, rows), tokenizer_path(TOKENIZER), window=64, end_id=0
    )
    sequence_rows = fill_sequences(chunks_df, window=64, pad_id=9).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    actual, lengths = Counter(), defaultdict(int)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        actual[chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(ids)] += 1
    encoded = [(doc_id, reference_token_ids(text, 0)) for doc_id, text in rows]
    expected = [
        (doc_id, i, len(ids), tuple(ids[i : i + 64]))
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)
    assert sorted(lengths) == list(range(len(lengths))) and sum(
        lengths.values()
    ) > 0.98 * 64 * len(lengths)
    for sequence_id, length in lengths.items():
        assert sequences[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [9] * (64 - length)
        )


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(table(spark, []), tokenizer_path(TOKENIZER), 1024, 0).collect()
        == []
    )


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 37), st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_without_exceeding_window(histogram):
    packed_counts = Counter()
    for lengths, repeats in plan_packs(histogram, 37):
        assert 0 < sum(lengths) <= 37 and repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == histogram


def test_least_squares_finds_the_packing_that_best_fit_misses():
    # Best-fit decreasing would pair 408 with 408 and need 1,167 sequences.
    assert plan_packs({408: 1000, 308: 2000}, 1024) == [((408, 308, 308), 1000)]


def test_packs_fit_window_not_divisible_into_length_buckets():
    packs = plan_packs({length: 50 for length in range(1, 302)}, 301)
    assert max(sum(pack.lengths) for pack in packs) == 301
    assert sum(pack.repeats for pack in packs) <= 1.01 * 50 * 151


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.random(12) * 100
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.abs(gradient[solution > 0]).max() < 1e-6
    )


def test_integer_partitions_sum_to_window_size():
    assert list(integer_partitions(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]
