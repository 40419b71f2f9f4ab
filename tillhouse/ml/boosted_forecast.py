"""Forecast next-month sales with gradient-boosted regression trees trained on year, month and sales."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.ml.features import build_category_codes, code_column, encode_categories
from tillhouse.ml.series import (
    SERIES_FEATURES,
    TARGET,
    build_forecast_training_data,
    chronological_window,
    build_monthly_sales_series,
    add_next_month_target,
)
from tillhouse.ml.splits import is_test
from tillhouse.ml.training import BoostingParams, prepare_training_set
from tillhouse.sources.scratch import materialize

FORECAST_BOOSTING = BoostingParams(depth=5)


def add_boosted_prediction(
    df: DataFrame,
    is_train: Column,
    features: Sequence[str],
    boosting: BoostingParams,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit one model on the rows matching ``is_train`` and add ``predicted`` to all rows; null if no rows match.

    If a new ``model_folder`` is given, the model is saved there and reloaded before scoring.
    """
    examples = prepare_training_set(df.filter(is_train))
    if examples is None:
        return df.withColumn("predicted", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regressor = GBTRegressor(
        labelCol=TARGET, predictionCol="predicted", **boosting.spark_parameters()
    )
    model = Pipeline(stages=[assembler, regressor]).fit(examples)
    if model_folder:
        model.save(model_folder)
        model = PipelineModel.load(model_folder)
    return model.transform(df).drop("features")


def backtest_boosted(
    lines: DataFrame,
    boosting: BoostingParams = FORECAST_BOOSTING,
    model_folder: str | None = None,
) -> DataFrame:
    """Return actual and predicted next-month sales for every month, fitting only on the training split.

    ``time_index`` is the zero-based month index within each split, for use as a chart axis.
    """
    monthly_sales = materialize(build_forecast_training_data(lines))
    indexed = monthly_sales.withColumn(
        "time_index", F.row_number().over(chronological_window("split")) - 1
    )
    scored = add_boosted_prediction(
        indexed, ~is_test(), SERIES_FEATURES, boosting, model_folder
    )
    return scored.withColumnRenamed(TARGET, "actual")


def forecast_boosted(
    lines: DataFrame,
    keys: Sequence[str] = (),
    boosting: BoostingParams = FORECAST_BOOSTING,
    model_folder: str | None = None,
) -> DataFrame:
    """Forecast sales for the month after each series' latest month; null for a series with only one month.

    A single global model is fitted across all series, with the series keys encoded as features.
    """
    monthly_sales = materialize(
        add_next_month_target(build_monthly_sales_series(lines, keys), keys)
    )
    if keys:
        monthly_sales = encode_categories(
            monthly_sales, build_category_codes(monthly_sales, keys), keys
        )
    with_counts = monthly_sales.withColumn(
        "examples", F.count(TARGET).over(Window.partitionBy(*keys))
    )
    features = [*SERIES_FEATURES, *map(code_column, keys)]
    scored = add_boosted_prediction(
        with_counts, F.isnotnull(TARGET), features, boosting, model_folder
    )
    return scored.filter(F.isnull(TARGET)).select(
        *keys,
        month_label("year", "month").alias("last_month"),
        month_label("year", "month", months_later=1).alias("forecast_month"),
        F.col("sales").alias("last_sales"),
        "examples",
        F.when(F.col("examples") > 0, F.col("predicted")).alias("forecast_sales"),
    )
