"""Generic data quality checks: declarative column tests, row counts and previews."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import row_as_json
from tillhouse.operators.joins import union_all

PREVIEW_ROWS = 10


class ColumnTests(NamedTuple):
    """The not-null and uniqueness constraints on one table's columns."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


def check_not_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column."""
    null_counts = table.select(
        [F.count_if(F.isnull(name)).alias(name) for name in columns]
    )
    return null_counts.unpivot([], list(columns), "column_name", "failures")


def check_unique(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct non-null values that occur more than once in each column."""
    return union_all(
        table.filter(F.isnotnull(name))
        .groupBy(name)
        .agg(F.count("*").alias("_uses"))
        .agg(
            F.lit(name).alias("column_name"),
            F.count_if(F.col("_uses") > 1).alias("failures"),
        )
        for name in columns
    )


def run_column_tests(
    tables: Mapping[str, DataFrame], tests_by_table: Mapping[str, ColumnTests]
) -> DataFrame:
    """Return one row per column test, with its failure count and whether it passed."""
    checks = {"not_null": check_not_null, "unique": check_unique}
    results = union_all(
        checks[test](tables[table], columns).select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(test).alias("test"),
            "failures",
        )
        for table, tests in tests_by_table.items()
        for test, columns in tests._asdict().items()
        if columns
    )
    return results.withColumn("passed", F.col("failures") == 0)


def preview_rows(table: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``n`` arbitrary rows, each serialized into a ``json`` column."""
    return table.limit(n).select(row_as_json().alias("json"))


def summarize_tables(
    tables: Mapping[str, DataFrame], n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each table's row count and a preview of up to ``n`` rows."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        ).withColumn(
            "preview", preview_rows(table, n).agg(F.collect_list("json")).scalar()
        )
        for name, table in tables.items()
    )
