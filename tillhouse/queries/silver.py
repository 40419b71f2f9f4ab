"""Jobs that clean ``bronze_lines`` and merge them into ``silver_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, marts, merge
from tillhouse.plans.lifetime import merge_and_refresh_lifetime
from tillhouse.plans.silver import stage_clean_lines, upsert_silver
from tillhouse.queries.inputs import (
    bronze_lines,
    read_silver_lines,
    create_warehouse_with_bronze,
    create_warehouse_with_bronze_and_silver,
)


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bronze line, with types parsed and text normalized."""
    return stage_clean_lines(create_warehouse_with_bronze(spark, data_dir))


def latest_per_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze lines as a feed without ``row_id``, keeping the latest record per order and product."""
    return cleaning.clean_sales_lines(bronze_lines(spark, data_dir).drop("row_id"))


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw dates and numbers that fail to parse, so they can be fixed upstream."""
    return cleaning.parse_loss_report(bronze_lines(spark, data_dir))


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row-level changes from a dry run of the bronze-to-silver merge."""
    incoming_df = cleaning.clean_sales_lines(bronze_lines(spark, data_dir))
    return merge.merge_change_report(read_silver_lines(spark, data_dir), incoming_df)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned bronze lines into silver and return the updated table."""
    return upsert_silver(create_warehouse_with_bronze_and_silver(spark, data_dir))


def customer_lifetime_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver and return the refreshed lifetime mart, recomputing only the affected customers."""
    return merge_and_refresh_lifetime(
        create_warehouse_with_bronze_and_silver(spark, data_dir)
    )


def monthly_sales_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver sales and profit by month as a post-load sanity check."""
    return marts.monthly_sales_profit(read_silver_lines(spark, data_dir))
