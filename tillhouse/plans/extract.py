"""Clean the training extract, a folder of Latin-1 CSV files, independently of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.names import normalize_column_names
from tillhouse.operators.tidying import (
    clean_for_training,
    fill_numeric_nulls,
    fill_text_nulls,
    parse_plain_numbers,
)
from tillhouse.schemas import SOURCE_COLUMNS, SOURCE_SCHEMA
from tillhouse.sources.csv_files import csv_header, export_csv, read_csv, read_csv_text

EXTRACT_ENCODING = "ISO-8859-1"


def _normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*normalize_column_names(df.columns))


def clean_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the extract, preserving its original column names."""
    header = csv_header(spark, folder, EXTRACT_ENCODING) or SOURCE_COLUMNS
    return clean_for_training(
        parse_plain_numbers(read_csv_text(spark, folder, header, EXTRACT_ENCODING))
    )


def export_clean_extract(
    spark: SparkSession, folder: str, export_folder: str
) -> DataFrame:
    """Write the cleaned extract to a new folder as UTF-8 CSV, then read it back with normalized column names."""
    cleaned = clean_extract(spark, folder)
    export_csv(cleaned, export_folder)
    return _normalize_headers(read_csv(spark, export_folder, cleaned.schema))


def load_training_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned extract as order lines. All-null columns are restored and filled because models need them."""
    lines = _normalize_headers(clean_extract(spark, folder)).to(SOURCE_SCHEMA)
    return fill_text_nulls(fill_numeric_nulls(lines))
