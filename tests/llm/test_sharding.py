"""Test that sharding preserves all rows, assigns contiguous slots, balances shard sizes and is deterministic."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tillhouse.llm.sharding import shard_documents, write_shards
from tillhouse.session import session_settings


def collect_shards(sharded_rows, input_rows):
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(
        input_rows
    )
    shards = defaultdict(list)
    for row in sorted(sharded_rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append((row.doc_id, row.text))
    return shards


def test_shard_sizes_stay_within_tolerance_despite_duplicate_skew(spark):
    rows = [
        (
            n * 7919 - 10**6,
            generate_text(n % 2000, n % 5 + 1) if n % 3 else "the same text é",
        )
        for n in range(12_000)
    ]
    docs_df = table(spark, rows)
    shards = collect_shards(shard_documents(docs_df, 6).collect(), rows)
    sizes = [
        sum(len(text.encode()) + 1 for _, text in shards[shard]) for shard in range(6)
    ]
    assert all(abs(size - sum(sizes) / 6) <= 0.01 * sum(sizes) / 6 for size in sizes)
    shards_per_text = Counter(
        text for shard in shards.values() for text in {text for _, text in shard}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same text é"
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert (
            collect_shards(shard_documents(docs_df.repartition(4), 6).collect(), rows)
            == shards
        )


def test_writes_all_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(3, "one")] * 4,
        (None, None),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, ""),
    ]
    write_shards(
        table(spark, rows).withColumn("slot", F.lit("stale")),
        str(tmp_path / "shards"),
        16,
    )
    assert set(
        collect_shards(spark.read.parquet(str(tmp_path / "shards")).collect(), rows)
    ) <= set(range(16))


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(table(spark, []), 16).collect() == []
