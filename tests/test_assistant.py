"""Tests for embedding, search and prompts against a brute-force NumPy reference. Questions and texts are synthetic."""

import json
import re

import numpy as np
import pytest

from tests.support import assert_same_rows, count_scanned_rows
from tillhouse.plans.assistant import build_cell_index, read_cell_index
from tillhouse.retrieval import search
from tillhouse.retrieval.pretrained import PretrainedEncoder
from tillhouse.session import session_settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

INDEX_SCHEMA = "doc_id bigint, chunk_no int, embedding array<double>"
QUESTIONS_SCHEMA = "question_id bigint, embedding array<double>"


def reference_embedding(text, weights):
    tokens = (token.lower() for token in re.findall("[A-Za-z0-9]+", text or ""))
    vector = np.sum([weights[token] for token in tokens if token in weights], axis=0)
    return vector / np.linalg.norm(vector) if vector.any() else None


def brute_force_top_k(chunks, questions, k):
    chunks = sorted(chunk for chunk in chunks if chunk[2] is not None)
    matrix = np.array([vector for *_, vector in chunks])
    hits = []
    for question_id, vector in questions:
        if vector is not None:
            scores = matrix @ vector
            top_indices = np.argsort(-scores.round(9), kind="stable")[:k]
            hits += [
                (question_id, rank, *chunks[i][:2], float(scores[i]))
                for rank, i in enumerate(top_indices, start=1)
            ]
    return hits


def test_pretrained_encoder_limits_batch_size_and_normalizes_embeddings(spark):
    def load_model():
        return lambda texts: np.array([[len(text), len(texts)] for text in texts])

    texts_df = create_local_dataframe(
        spark, [("abc",)] * 7 + [(None,)], "text string"
    ).coalesce(1)
    embedded_df = PretrainedEncoder(load_model, batch_size=4).embed(texts_df, "text")
    assert [row.embedding for row in embedded_df.collect()] == [[0.6, 0.8]] * 7 + [None]


@pytest.mark.parametrize("questions_per_block", [100, 3], ids=["in place", "in tiles"])
def test_search_breaks_ties_between_identical_embeddings(
    spark, monkeypatch, questions_per_block
):
    monkeypatch.setattr(search, "CHUNKS_PER_SHARD", 40)
    monkeypatch.setattr(search, "_SCORES_PER_PRODUCT", 64)
    raw_vectors = np.random.default_rng(4).normal(size=(200, 3))
    raw_vectors[::3] = raw_vectors[0]
    vectors = (
        raw_vectors / np.linalg.norm(raw_vectors, axis=1, keepdims=True)
    ).tolist()
    chunks = [(-(n // 2), n % 2, vector) for n, vector in enumerate(vectors)] + [
        (1, 0, None)
    ]
    questions = [*enumerate(vectors[:10]), (10, None)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        index_df = create_local_dataframe(spark, chunks, INDEX_SCHEMA).repartition(3)
        hits_df = search.similarity_top_k(
            index_df,
            create_local_dataframe(spark, questions, QUESTIONS_SCHEMA),
            7,
            questions_per_block,
        )
        assert_same_rows(hits_df, brute_force_top_k(chunks, questions, 7))


def test_search_handles_small_and_empty_indexes(spark, warehouse):
    questions_df = create_local_dataframe(spark, [(1, [1.0, 0.0])], QUESTIONS_SCHEMA)
    index_df = create_local_dataframe(
        spark,
        [(1, 0, [-1.0, 0.0]), (2, 0, [0.0, 1.0]), (3, 0, [0.0, 1.0]), (4, 0, None)],
        INDEX_SCHEMA,
    )
    expected = [(1, 1, 2, 0, 0.0), (1, 2, 3, 0, 0.0), (1, 3, 1, 0, -1.0)]
    assert_same_rows(search.similarity_top_k(index_df, questions_df), expected)
    assert search.similarity_top_k(index_df, questions_df.limit(0)).isEmpty()
    build_cell_index(warehouse, index_df)
    assert_same_rows(read_cell_index(warehouse).search(questions_df), expected)
    assert (
        build_cell_index(warehouse, materialize(index_df.limit(0)))
        .search(questions_df)
        .isEmpty()
    )


def test_single_question_scans_small_fraction_of_clustered_index(spark, warehouse):
    vectors = np.random.default_rng(1).normal(size=(30_000, 6))
    index_df = materialize(
        create_local_dataframe(
            spark,
            [(n, 0, vector) for n, vector in enumerate(vectors.tolist())],
            INDEX_SCHEMA,
        )
    )
    hits_df = build_cell_index(warehouse, index_df).search(
        create_local_dataframe(spark, [(1, vectors[0].tolist())], QUESTIONS_SCHEMA)
    )
    assert 0 < count_scanned_rows(hits_df) < 0.25 * len(vectors)
