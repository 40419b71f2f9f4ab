"""Mergeable distinct counts: HyperLogLog sketches of orders and customers per month and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_ID_COLUMNS = {"orders": "order_id", "customers": "customer_id"}
# Aggregation levels of the cube over month and region, indexed by Spark's grouping ID.
AGGREGATION_LEVELS = ["month_region", "month", "region", "all"]


def build_month_region_sketches(silver: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the row count and one HLL sketch per ID column for each month and region.

    Each sketch takes at most ``2 ** precision`` bytes. The default precision gives a standard error of about 1%.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision
        ).alias(name)
        for name, column in DISTINCT_ID_COLUMNS.items()
    ]
    return silver.groupBy("order_ym", "region").agg(
        F.count("*").alias("row_count"), *sketches
    )


def estimate_distinct_kpis(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct orders and customers by month and region, month, region and overall."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_ID_COLUMNS
    ]
    cube_df = sketches.cube("order_ym", "region").agg(
        F.get(F.lit(AGGREGATION_LEVELS), F.grouping_id().cast("int")).alias("level"),
        F.sum("row_count").alias("row_count"),
        *estimates,
    )
    return cube_df.select(
        "level", "order_ym", "region", "row_count", *DISTINCT_ID_COLUMNS
    )
