"""Test prefix sums, bounded sampling, grouped map operations and connected components."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import find_components
from tillhouse.llm.batches import map_groups
from tillhouse.llm.frames import bounded_sample, add_exclusive_prefix_sums
from tillhouse.llm.links import connected_components
from tillhouse.session import session_settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe


def test_prefix_sums_split_skewed_group_across_partitions(spark):
    rows = [("hot" if n % 3 else [None, "a"][n % 2], n, n % 7) for n in range(900)]
    materialized_dfs = []

    def checkpoint(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    df = create_local_dataframe(spark, rows, "name string, n long, amount long")
    # AQE would otherwise coalesce the range partitions of this small input into one.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = add_exclusive_prefix_sums(
            df, {"before": F.col("amount")}, ["n"], checkpoint, within=["name"]
        ).collect()
    totals = Counter()
    for row in sorted(actual, key=lambda row: row.n):
        assert row.before == totals[row.name]
        totals[row.name] += row.amount
    assert len(actual) == 900
    assert (
        max(Counter(row["_range"] for row in materialized_dfs[0].collect()).values())
        < 200
    )


def test_sample_is_bounded_when_most_rows_are_duplicates(spark):
    df = spark.range(300).select(F.greatest("id", F.lit(200)).alias("value"))
    sample = sorted(bounded_sample(df, 40).collect())
    assert len(set(sample)) == len(sample) == 40
    assert sample == sorted(bounded_sample(df.repartition(5), 40).collect())


def test_map_groups_handles_groups_spanning_arrow_batches(spark):
    def count_rows(group):
        return {"key": group["key"][:1], "size": [len(group)]}

    df = spark.range(100).withColumn("key", F.col("id") % 3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        sizes = dict(
            map_groups(df, ["key"], ["id"], count_rows, "key long, size long").collect()
        )
    assert sizes == {0: 34, 1: 33, 2: 33}


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(24), 24)
    edges = [*zip(chain, chain[1:]), *((90, leaf) for leaf in range(50, 80))]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = {
        node: min(component)
        for node, component in find_components(
            {*chain, 90, *range(50, 80)}, edges
        ).items()
    }
    actual = connected_components(edges_df, materialize).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
