"""Incrementally maintain the monthly mart from a stream in which corrections supersede earlier order lines.

Each micro-batch adds the latest versions to running totals and retracts superseded ones, so no line is double-counted.
Sums are stored as integer ticks (fixed-point units) with their non-null counts. The rare line whose amount is not a
whole number of ticks gets its own row in the totals table. In both cases, retracting a version is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import leftover, profit_margin, ticks, total_from_parts
from tillhouse.operators.marts import PRODUCT_LINE_BY_REGION
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.line_changes import process_line_changes

MART_TABLE = "gold.agg_monthly_region_product"
LATEST_LINES_TABLE = "state.monthly_mart_winners"
TOTALS_TABLE = "state.monthly_mart_totals"

_GROUP_COLUMNS = ("year_month", *PRODUCT_LINE_BY_REGION)
_MEASURE_COLUMNS = ("sales", "profit")
_TOTALS_KEY = (*_GROUP_COLUMNS, "odd_line")


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the signed delta that each change applies to its group's running totals."""
    measures = {"units": F.col("quantity").cast("long")} | {
        name: ticks(name).cast("decimal(38,0)") for name in _MEASURE_COLUMNS
    }
    residuals = [leftover(name).alias(name) for name in _MEASURE_COLUMNS]
    sign = F.col("sign")
    return changes_df.select(
        F.col("order_ym").alias("year_month"),
        *PRODUCT_LINE_BY_REGION,
        F.when(
            F.coalesce(*residuals).isNotNull(), F.struct("row_id", *residuals)
        ).alias("odd_line"),
        sign.alias("lines"),
        *((sign * expr).alias(name) for name, expr in measures.items()),
        *(
            F.when(expr.isNotNull(), sign).alias(f"{name}_values")
            for name, expr in measures.items()
        ),
    )


def _aggregate_totals(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in _TOTALS_KEY
    ]
    return deltas_df.groupBy(*_TOTALS_KEY).agg(*sum_exprs).filter(F.col("lines") > 0)


def _build_mart(totals_df: DataFrame) -> DataFrame:
    def sum_or_null(measure: str) -> Column:
        return F.sum(F.when(F.col(f"{measure}_values") > 0, F.col(measure)))

    amounts = [
        total_from_parts(sum_or_null(name), F.col("odd_line")[name]).alias(name)
        for name in _MEASURE_COLUMNS
    ]
    mart_df = totals_df.groupBy(*_GROUP_COLUMNS).agg(
        *amounts, sum_or_null("units").alias("units")
    )
    return mart_df.withColumn("margin_pct", profit_margin())


def stream_monthly_mart(bronze_stream: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the mart table after each micro-batch of bronze rows, and return it."""

    def update_mart(changes_df: DataFrame, label: str) -> None:
        if warehouse.label(TOTALS_TABLE) != label:
            deltas_df = _compute_deltas(changes_df)
            if warehouse.current(TOTALS_TABLE):
                deltas_df = deltas_df.unionByName(warehouse.read(TOTALS_TABLE))
            warehouse.replace(TOTALS_TABLE, _aggregate_totals(deltas_df), label)
        warehouse.replace(MART_TABLE, _build_mart(warehouse.read(TOTALS_TABLE)), label)

    process_line_changes(bronze_stream, warehouse, LATEST_LINES_TABLE, update_mart)
    return warehouse.read(MART_TABLE)
