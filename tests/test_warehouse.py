"""Tests for warehouse tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import reopen_warehouse, stopping_at
from tillhouse.session import session_settings
from tillhouse.sources import scratch
from tillhouse.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") != 99).isNull())


def test_replace_accepts_dataframe_derived_from_same_table(spark, warehouse):
    original_df = warehouse.replace("gold.numbers", spark.range(3))
    warehouse.replace("gold.numbers", original_df.filter("id > 0"))
    assert ids(warehouse.read("gold.numbers")) == [1, 2]
    assert ids(original_df) == [0, 1, 2]


def test_failed_write_leaves_table_intact_and_can_be_retried(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(2), "first")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace("gold.numbers", make_failing_df(spark), "second")
    assert (
        ids(warehouse.read("gold.numbers"))
        == ids(reopen_warehouse(warehouse).read("gold.numbers"))
        == [0, 1]
    )
    assert warehouse.label("gold.numbers") == "first"
    assert ids(warehouse.replace("gold.numbers", spark.range(1), "second")) == [0]


def test_committed_write_is_current_without_catalog_update(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(1), "first")
    with stopping_at("gold.numbers", after_writing=True):
        warehouse.replace("gold.numbers", spark.range(2), "second")
    same_catalog_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    assert same_catalog_warehouse.label("gold.numbers") == "second"
    assert ids(same_catalog_warehouse.read("gold.numbers")) == [0, 1]


def test_warehouse_ignores_tables_under_different_root(spark, warehouse, tmp_path):
    warehouse.replace("silver.numbers", spark.range(1))
    warehouse.append("state.log", spark.range(1))
    other_warehouse = Warehouse(spark, str(tmp_path), warehouse.prefix)
    other_warehouse.append("state.log", spark.range(5, 6))
    assert (
        ids(other_warehouse.create_if_absent("silver.numbers", spark.range(1).schema))
        == []
    )
    assert ids(other_warehouse.read("state.log")) == [5]


def test_only_committed_appends_are_visible(spark, warehouse):
    warehouse.append("state.log", spark.range(2))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.append("state.log", make_failing_df(spark))
    warehouse.append("state.log", spark.range(5, 6))
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert (
            ids(reader.read("state.log"))
            == ids(spark.table(reader.identifier("state.log")))
            == [0, 1, 5]
        )


def test_partition_overwrite_supersedes_only_unreferenced_directories(spark, warehouse):
    def make_partitioned_df(*row_ids):
        return (
            spark.range(100)
            .filter(F.col("id").isin(*row_ids))
            .withColumn("part", F.floor(F.col("id") / 10))
        )

    warehouse.replace("state.tens", spark.range(1), "first")
    warehouse.replace_parts("state.tens", make_partitioned_df(1, 11, 21), whole=True)
    warehouse.replace_parts("state.tens", make_partitioned_df(12, 32))
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert (
            ids(reader.read("state.tens"))
            == ids(spark.table(reader.identifier("state.tens")))
            == [1, 12, 21, 32]
        )
    superseded_dirs = [
        path.partition("/tens/")[2] for path in warehouse.superseded("state.tens")
    ]
    assert superseded_dirs == ["v000002.data/part=1", "v000001.first"]
    assert len(
        warehouse.superseded("state.tens", keep_label="first")
    ) == 1 and warehouse.tables() == ["state.tens"]


def test_context_exit_deletes_intermediates_and_keeps_results(spark):
    with scratch.intermediates(spark) as materialize_intermediate:
        intermediate_df = materialize_intermediate(spark.range(3).repartition(1))
        result_df = scratch.materialize(intermediate_df)
        temp_file = Path(intermediate_df.inputFiles()[0].removeprefix("file://"))
        assert temp_file.exists()
    assert not temp_file.exists() and ids(result_df) == [0, 1, 2]


def test_view_reflects_latest_table_version(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(1))
    warehouse.publish_view(
        "gold.v_numbers", f"SELECT * FROM {warehouse.identifier('gold.numbers')}"
    )
    warehouse.replace("gold.numbers", spark.range(2))
    assert ids(warehouse.read("gold.v_numbers")) == [0, 1]


def test_replace_allows_schema_change(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(1))
    assert warehouse.replace(
        "gold.numbers", spark.range(1).withColumn("more", F.lit("x"))
    ).first() == (0, "x")


def test_create_if_absent_preserves_existing_table(spark, warehouse):
    assert (
        ids(warehouse.create_if_absent("silver.numbers", spark.range(1).schema)) == []
    )
    warehouse.replace("silver.numbers", spark.range(1))
    assert ids(
        reopen_warehouse(warehouse).create_if_absent(
            "silver.numbers", spark.range(1).schema
        )
    ) == [0]


def test_attached_files_are_not_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "given"
    spark.range(2).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    warehouse.attach("silver.numbers", str(source_dir))
    warehouse.replace(
        "silver.numbers", warehouse.read("silver.numbers").withColumn("more", F.lit(1))
    )
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_replace_rejects_managed_table_with_same_name(spark, warehouse):
    warehouse.create_layer("gold.theirs")
    spark.range(1).write.saveAsTable(warehouse.identifier("gold.theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace("gold.theirs", spark.range(2).withColumn("more", F.lit(1)))


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "shop's data"), prefix="quoted_")
    for num_rows in (1, 2):
        warehouse.replace("gold.numbers", spark.range(num_rows))
        warehouse.append("state.log", spark.range(num_rows))
    assert ids(warehouse.read("gold.numbers")) == [0, 1]
    assert ids(warehouse.read("state.log")) == [0, 0, 1]


def test_scratch_files_use_configured_checkpoint_directory(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    ):
        assert str(tmp_path) in scratch.materialize(spark.range(1)).inputFiles()[0]


def test_get_shared_root_raises_on_cluster_without_shared_directory():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(fake_spark)
