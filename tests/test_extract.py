"""Tests for cleaning the training extract. The input files and their data quality issues are synthetic."""

from datetime import date

from tests.support import CSV_HEADER, assert_same_rows
from tillhouse.plans.extract import export_clean_extract, load_training_lines
from tillhouse.schemas import SOURCE_COLUMNS

DAY = date(2020, 1, 2)


def test_export_round_trip_is_lossless(spark, tmp_path):
    header = "Row ID,Order Date,Postal Code,Last Update.Note,Sales,Remarks"
    files = {
        "a.csv": [
            '1,1/2/2020,00501," Café ""24"", \\ ",1.50,',
            "2,2/30/2020,1,x,1,",
            "3,2020-01-02,,,,",
        ],
        "b.csv": [
            '1,1/2/2020,00501," Café ""24"", \\ ",1.5,',
            "3,1/2/2020,,Unknown,$4,",
            ",1/2/2020,A1,\t,0.00001,",
        ],
    }
    (tmp_path / "extract").mkdir()
    for name, records in files.items():
        (tmp_path / "extract" / name).write_bytes(
            "\r\n".join([header, *records, ""]).encode("latin-1")
        )

    cleaned_df = export_clean_extract(
        spark, str(tmp_path / "extract"), str(tmp_path / "export")
    )
    assert cleaned_df.columns == [
        "row_id",
        "order_date",
        "postal_code",
        "last_update.note",
        "sales",
    ]
    assert_same_rows(
        cleaned_df,
        [
            (1, DAY, "00501", ' Café "24", \\ ', 1.5),
            (3, DAY, "Unknown", "Unknown", 0.0),
            (3, DAY, "Unknown", "Unknown", 0.0),
            (0, DAY, "A1", "\t", 0.00001),
        ],
    )
    exported_csv = "".join(
        path.read_text("utf-8") for path in (tmp_path / "export").glob("*.csv")
    )
    assert (
        exported_csv.startswith(header.removesuffix(",Remarks") + "\n")
        and "Café" in exported_csv
    )


def test_all_null_feature_columns_are_retained_for_training(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n1,o,1/2/2020,1/2/2020")
    row = load_training_lines(spark, str(tmp_path)).first()
    assert (row.order_date, row.discount, row.segment) == (DAY, 0.0, "Unknown")


def test_empty_directory_returns_empty_dataframe_with_source_columns(spark, tmp_path):
    (tmp_path / "extract").mkdir()
    cleaned_df = export_clean_extract(
        spark, str(tmp_path / "extract"), str(tmp_path / "export")
    )
    assert cleaned_df.columns == list(SOURCE_COLUMNS) and cleaned_df.isEmpty()
