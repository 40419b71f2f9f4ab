"""Monthly sales time series and the training examples derived from them.

``keys`` are the columns that identify a series, and null is a valid key value; without keys there is one series. Order
lines are aggregated first, so later windows process one row per series and month regardless of input size.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero
from tillhouse.ml.splits import TEST_SHARE, split_name

SERIES_FEATURES = ("year", "month", "sales")
TARGET = "next_month_sales"


def chronological_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by year and month."""
    return Window.partitionBy(*keys).orderBy("year", "month")


def build_monthly_sales_series(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum sales per series and observed month. Lines with a null order date are excluded; null amounts count as 0."""
    dated_df = lines.filter(F.isnotnull("order_date"))
    by_month = dated_df.groupBy(
        *keys, F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    return by_month.agg(total_or_zero("sales").alias("sales"))


def add_next_month_target(monthly_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the next observed month's sales as the target, even across gaps. The target is null for the latest month."""
    return monthly_df.withColumn(
        TARGET, F.lead("sales").over(chronological_window(*keys))
    )


def chronological_split(
    examples_df: DataFrame, keys: Sequence[str] = (), test_share: float = TEST_SHARE
) -> DataFrame:
    """Add ``split``: ``test`` for the latest ``test_share`` of each series, rounded up, and ``train`` for the rest."""
    num_months = F.count("*").over(Window.partitionBy(*keys))
    # Use Decimal because floating-point error can push a whole-number product slightly higher, inflating the ceiling.
    num_test_months = F.ceil(num_months * F.lit(Decimal(str(test_share))))
    return examples_df.withColumn(
        "split",
        split_name(
            F.row_number().over(chronological_window(*keys))
            > num_months - num_test_months
        ),
    )


def build_forecast_training_data(
    lines: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Build one example per series and month, excluding the latest, with its target and train/test assignment."""
    examples_df = add_next_month_target(
        build_monthly_sales_series(lines, keys), keys
    ).filter(F.isnotnull(TARGET))
    return chronological_split(examples_df, keys)
