"""Helpers for loading job inputs from a data directory and setting up output warehouses."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.star import DIMENSIONS, Dimension, StarSchema
from tillhouse.plans.gold import GoldBuilder
from tillhouse.retrieval.encoders import TokenEncoder
from tillhouse.schemas import BRONZE_SCHEMA, BRONZE_TABLE, SILVER_SCHEMA, SILVER_TABLE
from tillhouse.sources.archive import unpack_archive
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, get_table_path
from tillhouse.sources.warehouse import Warehouse

WAREHOUSE_SETTING = "spark.tillhouse.warehouse"


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze order lines to be merged into silver."""
    return read_table(spark, data_dir, "bronze_lines")


def read_silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing typed order lines from the silver table."""
    return read_table(spark, data_dir, "silver_lines")


def read_published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table of the published star schema."""
    return read_table(spark, data_dir, "star_fact")


def read_published_star(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> StarSchema:
    """Read the published star schema with the given dimensions, or all dimensions if none are specified."""
    dimension_dfs = {
        dim: read_table(spark, data_dir, f"star_{dim.entity}")
        for dim in dimensions or DIMENSIONS
    }
    return StarSchema(read_published_fact(spark, data_dir), dimension_dfs)


def load_token_encoder(spark: SparkSession, data_dir: str) -> TokenEncoder:
    """Load the token encoder from the weights in the data directory."""
    return TokenEncoder(read_table(spark, data_dir, "encoder_tokens"))


def extract_archive_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Extract the files in an archive table to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, table_name)
    unpack_archive(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def create_warehouse_with_bronze(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized with the data directory's bronze table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        BRONZE_TABLE, get_table_path(data_dir, "bronze_lines"), BRONZE_SCHEMA
    )
    return warehouse


def create_warehouse_with_bronze_and_silver(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Create a scratch warehouse initialized with the data directory's bronze and silver tables."""
    warehouse = create_warehouse_with_bronze(spark, data_dir)
    warehouse.attach(
        SILVER_TABLE, get_table_path(data_dir, "silver_lines"), SILVER_SCHEMA
    )
    return warehouse


def get_output_warehouse(spark: SparkSession) -> Warehouse:
    """Return the session's configured warehouse for full refreshes, or a new scratch warehouse if none is set."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    return Warehouse(spark, root) if root else Warehouse.scratch(spark)


def create_gold_builder(spark: SparkSession, data_dir: str) -> GoldBuilder:
    """Create a gold layer builder from the data directory's silver lines."""
    return GoldBuilder(get_output_warehouse(spark), read_silver_lines(spark, data_dir))
