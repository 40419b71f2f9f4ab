"""Aggregate marts built from silver rather than the fact table, so each order line is counted exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, year_month
from tillhouse.functions.money import profit_margin, sum_sales_and_profit, total
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.ranking import top_k_rows
from tillhouse.schemas import CUSTOMER_COLUMNS
from tillhouse.sources.scratch import materialize

PRODUCT_LINE_BY_REGION = ("region", "category", "sub_category")
LIFETIME_PERCENTILES = (25, 50, 75, 90, 99)


def monthly_sales_profit(silver: DataFrame, months: int | None = None) -> DataFrame:
    """Sum sales and profit by ``order_ym``, rounded to two decimals and optionally limited to the first ``months``."""
    totals = silver.groupBy("order_ym").agg(*sum_sales_and_profit())
    rounded = totals.withColumns(
        {"sales": F.round("sales", 2), "profit": F.round("profit", 2)}
    )
    return top_k_rows(rounded, ["order_ym"], months)


def agg_monthly_region_product(silver: DataFrame) -> DataFrame:
    """Build the monthly mart: unrounded sales, profit, units and margin per month, region and product line."""
    totals = silver.groupBy(
        month_start("order_date").alias("year_month"), *PRODUCT_LINE_BY_REGION
    ).agg(*sum_sales_and_profit(), F.sum("quantity").alias("units"))
    return totals.withColumns(
        {"year_month": year_month("year_month"), "margin_pct": profit_margin()}
    )


def agg_customer_lifetime(silver: DataFrame) -> DataFrame:
    """Build the lifetime mart: one row per customer ID, name and segment, with amounts rounded to two decimals."""
    totals = silver.groupBy(*CUSTOMER_COLUMNS).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        *sum_sales_and_profit(),
    )
    return totals.withColumns(
        {
            "sales": F.round("sales", 2),
            "profit": F.round("profit", 2),
            "margin_pct": F.round(profit_margin(), 4),
        }
    )


def refresh_customer_lifetime(
    mart: DataFrame, silver: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Incrementally refresh the lifetime mart, recomputing only the customers in ``changed_lines`` from ``silver``.

    ``changed_lines`` must contain both the old and the new version of each changed row. Distinct order counts and
    first and last order dates cannot be updated from deltas, so affected customers are fully re-aggregated.
    """
    # Wrap the three key columns in a struct to make the joins null-safe.
    customer_key = F.struct(*CUSTOMER_COLUMNS).alias("customer")
    affected_keys = materialize(
        changed_lines.select(*CUSTOMER_COLUMNS).distinct()
    ).select(customer_key)
    affected_lines = join_lookups(
        silver.select("*", customer_key), [Lookup(affected_keys, ["customer"])], "inner"
    )
    unchanged = (
        mart.select("*", customer_key)
        .join(affected_keys, "customer", "left_anti")
        .drop("customer")
    )
    return unchanged.unionByName(agg_customer_lifetime(affected_lines))


def segment_lifetime_value(lifetime_mart: DataFrame) -> DataFrame:
    """Return the customer count and the total and mean of non-null lifetime sales for each segment."""
    return lifetime_mart.groupBy("segment").agg(
        F.count("*").alias("customers"),
        total("sales").alias("total_sales"),
        F.try_divide(total("sales"), F.count("sales")).alias("mean_sales"),
    )


def approx_lifetime_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = LIFETIME_PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate customer lifetime sales percentiles per segment, with relative rank error at most ``1 / accuracy``."""
    totals = (
        silver.filter(F.isnotnull("sales"))
        .groupBy(*CUSTOMER_COLUMNS)
        .agg(total("sales").alias("sales"))
    )
    segment_stats = totals.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.percentile_approx(
            "sales", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
        "percentile", "lifetime_sales"
    )
    return segment_stats.select("*", pairs).select(
        "segment", "percentile", "customers", "lifetime_sales"
    )
