"""Test the Jaccard join against a brute-force all-pairs comparison, and validate its MinHash pruning statistics."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, find_components, generate_text, table
from tillhouse.llm import minhash
from tillhouse.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_documents,
)


def mutate_words(text, num_changes, seed):
    words, rng = text.split(), random.Random(seed)
    for idx in rng.sample(range(len(words)), num_changes):
        words[idx] = f"changed{seed}"
    return " ".join(words)


def shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_jaccard_join(rows):
    sets = [shingles(text) for _, text in rows]
    pairs = combinations(
        [idx for idx, shingle_set in enumerate(sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    degrees = Counter(idx for edge in edges for idx in edge)
    for idx, component in find_components(range(len(rows)), edges).items():
        yield rows[idx][0], min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        ), degrees[idx]


def test_clusters_and_link_counts_match_brute_force_with_split_buckets(spark):
    base = generate_text(1, 120)
    long_text = generate_text(2, 6000)
    numbers = " ".join(map(str, range(44)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        *(mutate_words(base, seed % 4, seed) for seed in range(60)),
    ]
    texts += [
        long_text,
        mutate_words(long_text, 40, 1),
        long_text[:9000] + " " + generate_text(3, 4000),
        *(generate_text(n, 30) for n in range(10, 30)),
    ]
    texts += [
        numbers,
        numbers + " a b c d e f g h i j",
        "k l m n o p q r s t u " + numbers,
    ]
    rows = [
        *enumerate(texts, start=-3),
        (None, base),
        (None, "alone here"),
        (20, texts[23]),
        (21, generate_text(77, 9)),
    ]
    result_df = find_similar_documents(
        table(spark, rows), JaccardJoinConfig(slice_documents=7)
    )
    assert Counter(
        (row.doc_id, row.class_id, row.n_links) for row in result_df.collect()
    ) == Counter(brute_force_jaccard_join(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    duplicates = [(5, text), (5, text), (9, mutate_words(text, 1, 1)), (None, text)]
    docs_df = table(spark, [*duplicates, (7, None), (8, ""), (6, "own")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [5, 6, 7, 8]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(table(spark, [])).collect() == []


@pytest.mark.parametrize("compared", [20, 80, 160])
def test_pruning_threshold_matches_numerically_integrated_posterior(compared):
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = minhash.min_required_matches(compared, 0.8, 1e-6)
    assert compute_posterior(min_matches - 1) < 1e-6 <= compute_posterior(min_matches)


def test_minhash_estimate_is_unbiased_with_binomial_variance():
    multipliers = minhash.generate_permutations(160, 0)
    z_scores = []
    for seed in range(300):
        texts = generate_text(seed, 200), mutate_words(
            generate_text(seed, 200), 5, seed
        )
        signatures = (
            minhash.compute_signature(minhash.shingle_set(text, 5), multipliers)
            for text in texts
        )
        sig_a, sig_b = (
            np.frombuffer(signature, minhash.SIGNATURE_TYPE) for signature in signatures
        )
        a, b = map(shingles, texts)
        similarity = len(a & b) / len(a | b)
        z_scores.append(
            ((sig_a == sig_b).mean() - similarity)
            / (similarity * (1 - similarity) / 160) ** 0.5
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15
