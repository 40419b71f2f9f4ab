"""Scalability tests: jobs must handle key skew and avoid single-task bottlenecks."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    largest_partition_share,
)
from tillhouse.functions.text import row_fingerprint
from tillhouse.ml.training import prepare_training_set
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.numbering import add_row_numbers, add_surrogate_keys
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.queries import silver
from tillhouse.retrieval.cell_index import cluster_by_cell
from tillhouse.session import session_settings

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffle_lookup_join_avoids_skew_from_hot_and_null_keys(spark, how):
    bucket = F.col("id") % 3
    df = spark.range(0, 30_000, 1, 32).select(
        F.when(bucket == 0, 7).when(bucket == 1, F.col("id") % 900).alias("key")
    )
    lookup_df = spark.range(1_000).select(
        (F.col("id") % 800).alias("key"), F.col("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        joined_df = join_lookups(df, [Lookup(lookup_df, ["key"])], how)
        baseline_df = df.join(lookup_df, "key", how)
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert_same_rows(joined_df, baseline_df)
        assert (
            largest_partition_share(baseline_df) > 0.33
            and largest_partition_share(joined_df) < 0.12
        )


def test_lookup_join_avoids_skew_from_rare_high_fanout_key_in_one_partition(spark):
    # Key 0 has 600 rows, all in the first partition. The other 250 keys each have more rows but only one match.
    df = spark.range(0, 400_000, 1, 32).withColumn(
        "key", F.expr("IF(id < 600, 0, 1 + id % 250)")
    )
    lookup_df = spark.range(-2_000, 251).select(
        F.greatest("id", F.lit(0)).alias("key"), F.col("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST | FIXED_PARTITIONS):
        joined_df = join_lookups(df, [Lookup(lookup_df, ["key"], spread_by=["id"])])
        baseline_df = df.join(lookup_df, "key")
        checksum_exprs = F.count("*"), F.bit_xor(F.xxhash64("id", "key", "value"))
        assert (
            joined_df.agg(*checksum_exprs).first()
            == baseline_df.agg(*checksum_exprs).first()
        )
        assert (
            largest_partition_share(baseline_df) > 0.7
            and largest_partition_share(joined_df) < 0.12
        )


@pytest.mark.parametrize("partitions", ["1", "8", "300"])
def test_surrogate_keys_match_global_fingerprint_rank(spark, partitions):
    ids_in_hash_order = sorted(
        range(3_000),
        key=lambda row_id: hashlib.sha256(str(row_id).encode()).hexdigest(),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        keyed_df = add_surrogate_keys(
            spark.range(3_000), row_fingerprint(["id"]), "key"
        )
        assert_same_rows(keyed_df, enumerate(ids_in_hash_order, start=1))


def test_add_surrogate_keys_reuses_exchange_and_keeps_partitions_balanced(spark):
    assert "ReusedExchange" in get_executed_plan(
        add_surrogate_keys(spark.range(3_000), row_fingerprint(["id"]), "key")
    )
    with session_settings(spark, FIXED_PARTITIONS):
        assert (
            largest_partition_share(
                add_surrogate_keys(spark.range(30_000), row_fingerprint(["id"]), "key")
            )
            < 0.06
        )


@pytest.mark.parametrize(
    "size_settings", [{}, NO_BROADCAST | FIXED_PARTITIONS], ids=["small", "large"]
)
def test_row_numbers_restart_for_each_group(spark, size_settings):
    df = spark.range(3_000).withColumn("group", F.col("id") % 3)
    with session_settings(spark, size_settings):
        numbered_df = add_row_numbers(df, ["id"], "number", within=["group"])
        assert_same_rows(
            numbered_df, [(value, value % 3, value // 3 + 1) for value in range(3_000)]
        )


@pytest.mark.parametrize("row_groups", [1, 500])
def test_repartitions_only_unsplittable_files(spark, tmp_path, row_groups):
    path = str(tmp_path / "many numbers.parquet")
    pq.write_table(
        pa.table({"id": range(200_000)}), path, row_group_size=200_000 // row_groups
    )
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        df = spark.read.parquet(path)
        expect_unchanged = row_groups > 1 or spark.sparkContext.defaultParallelism <= 2
        assert (repartition_for_parallelism(df) is df) == expect_unchanged


def test_deduplication_applies_window_group_limit_before_shuffle(spark, data_dir):
    pre_shuffle_plan = get_executed_plan(
        silver.latest_per_order_product(spark, data_dir)
    ).partition("Exchange hash")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_training_set_partitions_are_capped_at_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(25 * num_cores)}):
        assert (
            prepare_training_set(spark.range(60_000 * num_cores)).rdd.getNumPartitions()
            == num_cores
        )


def test_cluster_by_cell_sorts_chunks_without_materializing(spark):
    centroids_df = spark.range(40).selectExpr(
        "int(id) AS cell", "array(double(id)) AS centroid"
    )
    clustered_df = cluster_by_cell(
        spark.range(400).selectExpr("id", "array(double(id % 40)) AS embedding"),
        centroids_df,
    )
    assert not clustered_df.inputFiles()
    assert [(row.cell, row.id % 40) for row in clustered_df.collect()] == [
        (n // 10, n // 10) for n in range(400)
    ]
