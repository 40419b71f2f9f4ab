"""Next-month forecasts by ordinary least squares, with one fit per series.

With three features the normal equations have a short closed form, so any number of series can be fitted in parallel
using native window aggregates.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.ml.metrics import mean_squared_error
from tillhouse.ml.series import (
    SERIES_FEATURES,
    TARGET,
    build_forecast_training_data,
    chronological_window,
    build_monthly_sales_series,
    add_next_month_target,
)
from tillhouse.ml.splits import is_test

MIN_EXAMPLES = 24

# Features are collinear within rounding error if the determinant of their correlation matrix is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def add_linear_prediction(
    monthly_df: DataFrame, is_train: Column, window: WindowSpec
) -> DataFrame:
    """Add ``predicted`` from an OLS fit, with an intercept, on the rows in ``window`` that satisfy ``is_train``.

    The prediction is null where the fit has no unique solution.
    """
    train_cols = {
        name: F.when(is_train, F.col(name)) for name in (*SERIES_FEATURES, TARGET)
    }
    moments = {f"mean_{x}": F.avg(train_cols[x]) for x in train_cols}
    moments |= {
        f"cov_{x}_{y}": F.covar_pop(train_cols[x], train_cols[y])
        for x in train_cols
        for y in SERIES_FEATURES
    }

    def covariance_determinant(replaced_feature: str | None = None) -> Column:
        row_names = [TARGET if x == replaced_feature else x for x in SERIES_FEATURES]
        return _determinant(
            [[F.col(f"cov_{x}_{y}") for y in SERIES_FEATURES] for x in row_names]
        )

    # Cramer's rule: a feature's slope is the determinant with the target in its place, divided by the original one.
    denominator = covariance_determinant()
    numerator = sum(
        covariance_determinant(x) * (F.col(x) - F.col(f"mean_{x}"))
        for x in SERIES_FEATURES
    )
    is_full_rank = denominator > _COLLINEARITY_TOLERANCE * prod(
        F.col(f"cov_{x}_{x}") for x in SERIES_FEATURES
    )
    predicted = F.when(is_full_rank, F.col(f"mean_{TARGET}") + numerator / denominator)
    moments_df = monthly_df.withColumns(
        {name: moment.over(window) for name, moment in moments.items()}
    )
    return moments_df.select(*monthly_df.columns, predicted.alias("predicted"))


def backtest_linear(lines: DataFrame) -> DataFrame:
    """Return actual and predicted next-month sales for every month, fitting on the training months only."""
    scored_df = add_linear_prediction(
        build_forecast_training_data(lines), ~is_test(), Window.partitionBy()
    )
    return scored_df.withColumnRenamed(TARGET, "actual")


def walk_forward_linear(
    lines: DataFrame, keys: Sequence[str], min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Return the walk-forward RMSE of :func:`forecast_linear` and of a no-change baseline for each series.

    Each month is predicted from a fit on earlier months only, so the model is worth using where it beats the baseline.
    """
    history_window = chronological_window(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    examples_df = add_next_month_target(
        build_monthly_sales_series(lines, keys), keys
    ).filter(F.isnotnull(TARGET))
    scored_df = add_linear_prediction(
        examples_df.withColumn("known", F.count("*").over(history_window)),
        F.lit(True),
        history_window,
    )
    forecasts_df = scored_df.filter(
        (F.col("known") >= min_examples) & F.isnotnull("predicted")
    )
    return forecasts_df.groupBy(*keys).agg(
        F.count("*").alias("forecasts"),
        F.sqrt(mean_squared_error(TARGET, "predicted")).alias("model_rmse"),
        F.sqrt(mean_squared_error(TARGET, "sales")).alias("no_change_rmse"),
    )


def forecast_linear(
    lines: DataFrame, keys: Sequence[str], min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Forecast sales for the month after each series ends. The forecast is null if the history is too short."""
    series_window = Window.partitionBy(*keys)
    monthly_df = add_next_month_target(build_monthly_sales_series(lines, keys), keys)
    scored_df = add_linear_prediction(monthly_df, F.isnotnull(TARGET), series_window)
    latest_df = scored_df.withColumn(
        "examples", F.count(TARGET).over(series_window)
    ).filter(F.isnull(TARGET))
    return latest_df.select(
        *keys,
        "examples",
        month_label("year", "month", months_later=1).alias("forecast_month"),
        F.when(F.col("examples") >= min_examples, F.col("predicted")).alias(
            "forecast_sales"
        ),
    )
