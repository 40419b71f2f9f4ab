"""Clean a table for model training, based only on column types and names.

These rules differ from the silver layer's: nulls are filled rather than kept, and rows with null dates are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType

from tillhouse.functions.names import named, normalize_column_names
from tillhouse.functions.parsing import calendar_date, strict_integer, strict_number
from tillhouse.schemas import SOURCE_TYPES
from tillhouse.sources.scratch import materialize

UNKNOWN = "Unknown"


def _columns_of_type(rows: DataFrame, dtype: type[DataType]) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, dtype)]


def _fill_nulls(rows: DataFrame, dtype: type[DataType], value: int | str) -> DataFrame:
    return rows.withColumns(
        {
            name: F.coalesce(named(name), F.lit(value))
            for name in _columns_of_type(rows, dtype)
        }
    )


def parse_plain_numbers(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric order line columns from strings. Formatted numbers, such as currency amounts, become null."""
    parsed = {}
    for column, normalized_name in zip(
        raw_df.columns, normalize_column_names(raw_df.columns)
    ):
        dtype = SOURCE_TYPES.get(normalized_name, StringType()).simpleString()
        if dtype == "double":
            parsed[column] = strict_number(F.trim(named(column)))
        elif dtype in ("int", "bigint"):
            parsed[column] = strict_integer(F.trim(named(column)), dtype)
    return raw_df.withColumns(parsed)


def drop_empty_columns(rows: DataFrame) -> DataFrame:
    """Drop all-null columns, detected in a single pass. If the table has no non-null values, keep every column."""
    non_null_counts = rows.select(
        [F.count(named(name)) for name in rows.columns]
    ).first()
    non_empty_cols = [
        named(name) for name, count in zip(rows.columns, non_null_counts) if count
    ]
    return rows.select(non_empty_cols) if non_empty_cols else rows


def fill_numeric_nulls(rows: DataFrame, value: int = 0) -> DataFrame:
    """Replace nulls in all numeric columns with ``value``."""
    return _fill_nulls(rows, NumericType, value)


def fill_text_nulls(rows: DataFrame, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls in all string columns with ``value``."""
    return _fill_nulls(rows, StringType, value)


def coerce_date_columns(rows: DataFrame) -> DataFrame:
    """Parse every string column that has the word "date" in its name. Unparseable dates become null."""
    str_cols = _columns_of_type(rows, StringType)
    date_cols = [
        col
        for col, name in zip(str_cols, normalize_column_names(str_cols))
        if "date" in name.split("_")
    ]
    return rows.withColumns({col: calendar_date(named(col)) for col in date_cols})


def drop_undated_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any date column."""
    for name in _columns_of_type(rows, DateType):
        rows = rows.filter(named(name).isNotNull())
    return rows


def clean_for_training(rows: DataFrame) -> DataFrame:
    """Deduplicate, drop all-null columns, fill nulls, parse dates and drop rows with null dates.

    Rows that become duplicates only after null filling or date parsing are kept. The deduplicated rows are
    materialized so that detecting all-null columns does not scan the source a second time.
    """
    return (
        materialize(rows.distinct())
        .transform(drop_empty_columns)
        .transform(fill_numeric_nulls)
        .transform(fill_text_nulls)
        .transform(coerce_date_columns)
        .transform(drop_undated_rows)
    )
