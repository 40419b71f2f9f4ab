"""Jobs that build and write the gold tables from ``silver_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.star import CUSTOMER, ORDER, PRODUCT, REGION
from tillhouse.plans.gold import gold_inventory
from tillhouse.queries.inputs import create_gold_builder


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with a dense surrogate key per distinct customer ID, name and segment."""
    return create_gold_builder(spark, data_dir).dimension(CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with a dense surrogate key per distinct ID, category, sub-category and name."""
    return create_gold_builder(spark, data_dir).dimension(PRODUCT)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension, with a dense surrogate key per distinct geography (country through postal code)."""
    return create_gold_builder(spark, data_dir).dimension(REGION)


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order header dimension, with a dense surrogate key, dates, ship mode and shipping speed bucket."""
    return create_gold_builder(spark, data_dir).dimension(ORDER)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with calendar attributes for each day from the first order date to the last."""
    return create_gold_builder(spark, data_dir).calendar()


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, with one row per order line and combination of matching dimension rows."""
    return create_gold_builder(spark, data_dir).star().fact


def fact_sales_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with exactly one row per order line, so its totals match the silver table."""
    return create_gold_builder(spark, data_dir).star(one_per_line=True).fact


def agg_monthly_region_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, profit, units and margin by month, region and product line."""
    return create_gold_builder(spark, data_dir).monthly_mart()


def agg_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's first and last order, order count, units, sales, profit and margin."""
    return create_gold_builder(spark, data_dir).lifetime_mart()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight gold tables and six views, and list each with its row count and maximum surrogate key."""
    builder = create_gold_builder(spark, data_dir)
    builder.everything()
    return gold_inventory(builder.warehouse)
