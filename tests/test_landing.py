"""Tests for ingestion, type inference and the end-to-end refresh. The files and their defects are synthetic."""

import pytest

from tests.support import CSV_HEADER, assert_same_rows, reopen_warehouse, stopping_at
from tillhouse.plans.gold import MONTHLY_MART, STAR_KEYS, gold
from tillhouse.plans.quality import TEST_RESULTS_TABLE
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.schemas import BRONZE_TABLE, SOURCE_COLUMNS, SILVER_TABLE
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming.ingest import ingest_landing_folder


def make_archive_df(spark, files):
    rows = [
        (file_id, name, content)
        for file_id, (name, content) in enumerate(files.items())
    ]
    return create_local_dataframe(
        spark, rows, "file_id bigint, file_name string, content binary"
    )


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def make_orders_csv(*rows):
    records = [
        f"{row_id},O,{order_date},,,C,,,,,,,West,P,Tools,Saws,,{sales},1,0,1"
        for row_id, order_date, sales in rows
    ]
    return "\n".join([CSV_HEADER, *records])


def test_ingest_preserves_all_raw_records(warehouse, tmp_path):
    header = b"Row ID,Sub-Category,Postal/Code"
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "header_only.csv").write_bytes(header)
    (tmp_path / "crlf.csv").write_bytes(
        b"\xef\xbb\xbf"
        + header
        + b'\r\n1,"24"", wide",00501\r\n\r\n2,short\r\n3\r\n4,a,b,surplus\r\n5,"",\r\n'
    )
    (tmp_path / "lf.csv").write_bytes(
        header + b'\nx6, padded ,back\\\n7,a\rb,"c\rd"\n,,\n#8,\xff,\n' + header
    )
    bronze_df = ingest_landing_folder(warehouse, str(tmp_path))
    assert bronze_df.dtypes == [
        ("row_id", "bigint"),
        ("sub_category", "string"),
        ("postal_code", "string"),
    ]
    assert_same_rows(
        bronze_df,
        [
            (1, '24", wide', "00501"),
            (2, "short", None),
            (3, None, None),
            (4, "a", "b"),
            (5, None, None),
            (None, " padded ", "back\\"),
            (7, "a\rb", "c\rd"),
            (None, None, None),
            (None, "\N{REPLACEMENT CHARACTER}", None),
            (None, "Sub-Category", "Postal/Code"),
        ],
    )


def test_incremental_ingest_appends_only_new_files(warehouse, tmp_path):
    assert ingest_landing_folder(warehouse, str(tmp_path)).columns == list(
        SOURCE_COLUMNS
    )
    (tmp_path / "empty.csv").write_text("")
    assert ingest_landing_folder(warehouse, str(tmp_path)).count() == 0
    for name in ("first.csv", "resent.csv"):
        (tmp_path / name).write_text(make_orders_csv((1, "2026-01-01", 5)))
    assert (
        ingest_landing_folder(warehouse, str(tmp_path), files_per_batch=1).count() == 2
    )
    assert (
        ingest_landing_folder(reopen_warehouse(warehouse), str(tmp_path)).count() == 2
    )
    assert reopen_warehouse(warehouse).read(BRONZE_TABLE).count() == 2


def test_ingest_rejects_files_not_matching_bronze_schema(warehouse, tmp_path):
    ingest_landing_folder(warehouse, str(tmp_path))
    (tmp_path / "other.csv").write_text("Row ID,Colour\n1,red")
    with pytest.raises(ValueError, match="colour"):
        ingest_landing_folder(warehouse, str(tmp_path))


def test_interrupted_refresh_resumes_and_is_idempotent_for_resent_files(
    warehouse, tmp_path
):
    def get_versions():
        return {
            table: warehouse.current(table)
            for table in (SILVER_TABLE, *map(gold, STAR_KEYS), TEST_RESULTS_TABLE)
        }

    def refresh_and_collect_mart():
        reopened = reopen_warehouse(warehouse)
        refresh_warehouse(reopened, str(tmp_path))
        return reopened.read(gold(MONTHLY_MART)).select("year_month", "sales").collect()

    orders_csv = make_orders_csv(
        (1, "2026-01-01", 5), (1, "2/1/2026", "$7"), ("", "2026-02-02", 1)
    )
    (tmp_path / "first.csv").write_text(orders_csv)
    with stopping_at(gold("fact_sales")):
        refresh_warehouse(warehouse, str(tmp_path))
    committed_versions = {
        table: version for table, version in get_versions().items() if version
    }
    assert (
        SILVER_TABLE in committed_versions and gold("dim_order") in committed_versions
    )

    assert refresh_and_collect_mart() == [("2026-02", 8.0)]
    assert committed_versions.items() < get_versions().items() and all(
        get_versions().values()
    )
    assert (
        reopen_warehouse(warehouse)
        .read(TEST_RESULTS_TABLE)
        .filter("NOT passed")
        .count()
        > 0
    )

    (tmp_path / "resent.csv").write_text(orders_csv)
    assert refresh_and_collect_mart() == [("2026-02", 8.0)]
