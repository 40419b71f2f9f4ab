"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

CSV_HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,"
    "Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, [tuple(row.get(name) for name in schema.names) for row in rows], schema
    )


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, rows)


def make_silver_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, SILVER_SCHEMA, rows)


def run_sql(
    data_dir: str, query: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query on the Parquet tables in ``data_dir``, optionally checking the result's column names."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = connection.sql(query)
        assert expected_columns is None or result.columns == list(expected_columns)
        return result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return (
        [value is None for value in row],
        exact_values,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: Iterable | DataFrame,
    expected: Iterable | DataFrame,
    tolerance: float = 1e-11,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and count the rows its file scans output, after pushdown but before post-scan filters."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan"):
            row_count += node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return row_count


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new session would, with the same files but no catalog entries."""
    return Warehouse(
        warehouse.spark, warehouse.root, prefix=f"again_{uuid.uuid4().hex[:12]}_"
    )


@contextmanager
def stopping_at(table: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first write to ``table`` and assert that the block raises it."""
    original_write = Warehouse._write

    def write_or_fail(warehouse: Warehouse, name: str, *args):
        if name != table:
            return original_write(warehouse, name, *args)
        if after_writing:
            original_write(warehouse, name, *args)
        raise InterruptedError("stopped by the test")

    with patch.object(Warehouse, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def assert_beats_majority_baseline(scores: pd.DataFrame) -> None:
    """Assert that predictions match their probabilities and beat majority-class accuracy by at least 0.05."""
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert (scores.prediction == scores.label).mean() >= scores.label.value_counts(
        normalize=True
    ).max() + 0.05
