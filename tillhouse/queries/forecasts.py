"""Jobs that prepare training data for, backtest and publish next-month sales forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml import metrics, series
from tillhouse.ml.boosted_forecast import backtest_boosted
from tillhouse.ml.linear_forecast import (
    backtest_linear,
    forecast_linear,
    walk_forward_linear,
)
from tillhouse.ml.splits import is_test
from tillhouse.operators.marts import PRODUCT_LINE_BY_REGION
from tillhouse.plans.extract import load_training_lines
from tillhouse.plans.forecasting import publish_forecast, report_backtest
from tillhouse.queries.inputs import (
    get_output_warehouse,
    read_silver_lines,
    extract_archive_table,
)

REGION_CATEGORY = ("region", "category")


def forecast_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per region and category, with next-month targets and a chronological train/test split."""
    return series.build_forecast_training_data(
        read_silver_lines(spark, data_dir), REGION_CATEGORY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out R-squared and RMSE per region and category for the naive (last value) baseline forecast."""
    test_df = forecast_training_frame(spark, data_dir).filter(is_test())
    baseline_df = test_df.withColumnsRenamed(
        {series.TARGET: "actual", "sales": "predicted"}
    )
    return metrics.regression_metrics(baseline_df, REGION_CATEGORY)


def sales_forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the gradient-boosted forecast on the training extract and report its hold-out R-squared and RMSE."""
    lines_df = load_training_lines(
        spark, extract_archive_table(spark, data_dir, "extract_files")
    )
    return report_backtest(
        get_output_warehouse(spark), "boosted_backtest", backtest_boosted(lines_df)
    )


def sales_forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast on the silver lines and log its hold-out R-squared and RMSE."""
    backtest_df = backtest_linear(read_silver_lines(spark, data_dir))
    return report_backtest(
        get_output_warehouse(spark), "linear_backtest", backtest_df
    ).select(backtest_df.columns)


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gradient-boosted forecast of total sales for the month after the latest one in the data."""
    forecast_df = publish_forecast(
        get_output_warehouse(spark), read_silver_lines(spark, data_dir)
    )
    return forecast_df.select(
        "forecast_month", "last_month", "last_sales", "examples", "forecast_sales"
    )


def forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gradient-boosted forecast of next month's sales per category."""
    return publish_forecast(
        get_output_warehouse(spark), read_silver_lines(spark, data_dir), ["category"]
    )


def forecast_mart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's sales per region and product line, fitting a separate linear model to each series."""
    return forecast_linear(read_silver_lines(spark, data_dir), PRODUCT_LINE_BY_REGION)


def forecast_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation of each mart series' linear model against the naive (last value) baseline."""
    return walk_forward_linear(
        read_silver_lines(spark, data_dir), PRODUCT_LINE_BY_REGION
    )
