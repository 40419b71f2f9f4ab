"""Test source mixing against an iterative cap-and-redistribute reference, and check quality-weighted sampling."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tillhouse.llm.mixing import MixtureConfig, mix_documents, plan_mix

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[idx % 3] for idx, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_plan_meets_source_targets_by_epoch_and_mix_matches_plan(spark):
    rng = random.Random(4)
    sources = ["hot"] * 30 + ["B", "a", "a", "é", "é", "é", "😀", "\uffff", None, None]
    rows = [
        (n, generate_text(n, rng.randint(1, 40)), rng.choice(sources))
        for n in range(600)
    ]
    rows += [(1000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[3], (None, "x y", "B"), (7, None, "void")]
    docs_df = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    config = MixtureConfig((5, 2, 1))
    plan = plan_mix(docs_df, config).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = reference_targets(sizes)
    assert len(plan) == len(rows)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 40 for source, target in targets.items()
    )

    mixed_df = mix_documents(docs_df.repartition(5), config)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_sampling_is_weighted_by_quality(spark):
    rows = [(n, "one word each", "named" if n < 4000 else "other") for n in range(4100)]
    quality = F.lit([4.0, 1.0, None, float("nan")])[F.col("doc_id") % 4]
    mixed = mix_documents(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        MixtureConfig({"named": 1}, share=0.05),
        quality,
    ).collect()
    sample_counts = Counter(row.doc_id % 4 for row in mixed)
    assert len(mixed) == 205 and {row.source for row in mixed} == {"named"}
    assert (
        set(sample_counts) == {0, 1} and 2.5 < sample_counts[0] / sample_counts[1] < 6
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            table(spark, [], SOURCE_DOCUMENTS_SCHEMA), MixtureConfig((1,))
        ).collect()
        == []
    )
