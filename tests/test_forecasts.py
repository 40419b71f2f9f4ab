"""Tests for monthly series, linear forecasts against a NumPy reference, and gradient-boosted forecast edge cases."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, make_silver_df
from tillhouse.ml.boosted_forecast import backtest_boosted
from tillhouse.ml.linear_forecast import backtest_linear, forecast_linear
from tillhouse.ml.metrics import regression_metrics
from tillhouse.ml.series import build_forecast_training_data
from tillhouse.ml.training import BoostingParams
from tillhouse.queries import forecasts
from tillhouse.sources.tables import create_local_dataframe

FAST_BOOSTING = BoostingParams(depth=2, trees=3)


def make_monthly_lines(sales, first_month=0, **keys):
    """Build one order line per amount in consecutive months, starting ``first_month`` months after January 2020."""
    monthly_sales = enumerate(sales, start=first_month)
    return [
        keys | {"order_date": date(2020 + n // 12, 1 + n % 12, 9), "sales": amount}
        for n, amount in monthly_sales
    ]


def predict_least_squares(features, targets, new_features):
    feature_means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(features - feature_means, targets - targets.mean())[
        0
    ]
    return targets.mean() + (new_features - feature_means) @ coefficients


def test_training_data_skips_missing_months_and_drops_latest_month(spark):
    lines_df = make_silver_df(
        spark,
        *make_monthly_lines([1.0, None]),
        *make_monthly_lines([4.0], first_month=3),
        {"sales": 9.0},
    )
    assert_same_rows(
        build_forecast_training_data(lines_df),
        [(2020, 1, 1.0, 0.0, "train"), (2020, 2, 0.0, 4.0, "test")],
    )


def test_holdout_size_is_twenty_percent_rounded_up(spark):
    lengths = (1, 5, 6, 15, 35)
    lines_df = make_silver_df(
        spark,
        *(
            line
            for n in lengths
            for line in make_monthly_lines([1.0] * (n + 1), region=str(n))
        ),
    )
    test_counts_df = (
        build_forecast_training_data(lines_df, ["region"])
        .filter("split = 'test'")
        .groupBy("region")
        .count()
    )
    assert dict(test_counts_df.collect()) == {"1": 1, "5": 1, "6": 2, "15": 3, "35": 7}


def test_r2_may_be_negative_and_is_null_for_constant_actuals(spark):
    rows = [("poor", 1.0, 3.0), ("poor", 3.0, 1.0), *[("flat", 0.1, 1.1)] * 3]
    scored_df = create_local_dataframe(
        spark, rows, "key string, actual double, predicted double"
    )
    assert_same_rows(
        regression_metrics(scored_df, ["key"]),
        [("poor", 2, -3.0, 2.0), ("flat", 3, None, 1.0)],
    )


def test_linear_backtest_matches_least_squares_fit_on_training_split(spark, data_dir):
    backtest_pdf = (
        forecasts.sales_forecast_linear(spark, data_dir)
        .orderBy("year", "month")
        .toPandas()
    )
    features = backtest_pdf[["year", "month", "sales"]].to_numpy()
    train_mask = (backtest_pdf.split == "train").to_numpy()
    assert list(backtest_pdf.actual[:-1]) == list(backtest_pdf.sales[1:])
    assert list(train_mask) == sorted(train_mask, reverse=True) and sum(
        ~train_mask
    ) == math.ceil(len(backtest_pdf) / 5)
    expected = predict_least_squares(
        features[train_mask], backtest_pdf.actual[train_mask], features
    )
    assert list(backtest_pdf.predicted) == pytest.approx(expected, rel=1e-9)


@pytest.fixture(scope="module")
def histories(data_dir):
    return run_sql(
        data_dir,
        """SELECT region, category, sub_category, list([y, m, sales] ORDER BY y, m) FROM (
            SELECT region, category, sub_category, year(order_date) AS y, month(order_date) AS m,
                sum(coalesce(sales, 0)) AS sales
            FROM silver_lines WHERE order_date IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL""",
    )


def test_walk_forward_validation_refits_on_prior_months_only(
    spark, data_dir, histories
):
    expected = []
    for *keys, history in histories:
        features = np.array(history)
        sales = features[:, 2]
        if predicted := [
            predict_least_squares(features[:n], sales[1 : n + 1], features[n])
            for n in range(24, len(features) - 1)
        ]:
            rmse_values = [
                float(np.sqrt(np.mean((sales[25:] - forecast) ** 2)))
                for forecast in (predicted, sales[24:-1])
            ]
            expected.append((*keys, len(predicted), *rmse_values))
    assert_same_rows(
        forecasts.forecast_walk_forward(spark, data_dir), expected, tolerance=1e-8
    )


def test_mart_forecast_fits_least_squares_per_series(spark, data_dir, histories):
    expected = []
    for *keys, history in histories:
        features = np.array(history)
        year, month = divmod(int(features[-1, 0] * 12 + features[-1, 1]), 12)
        forecast = (
            float(predict_least_squares(features[:-1], features[1:, 2], features[-1]))
            if len(features) > 24
            else None
        )
        expected.append((*keys, len(features) - 1, f"{year}-{month + 1:02d}", forecast))
    assert_same_rows(
        forecasts.forecast_mart_series(spark, data_dir), expected, tolerance=1e-8
    )


def test_rank_deficient_fit_returns_null_predictions(spark):
    irregular_sales = [float(n * n % 7) for n in range(30)]
    series = {
        "constant sales": make_monthly_lines([0.1] * 30),
        "sales follow the calendar": make_monthly_lines([0.1 * n for n in range(30)]),
        "one year": make_monthly_lines(irregular_sales[:13]),
        "three examples": make_monthly_lines(irregular_sales[:4], first_month=10),
        "sound": make_monthly_lines(irregular_sales),
    }
    lines_df = make_silver_df(
        spark, *(line | {"region": name} for name in series for line in series[name])
    )
    forecast_df = forecast_linear(lines_df, ["region"], min_examples=0).dropna(
        subset=["forecast_sales"]
    )
    assert [row.region for row in forecast_df.collect()] == ["sound"]
    assert {
        row.predicted
        for row in backtest_linear(make_silver_df(spark, *series["one year"])).collect()
    } == {None}


def test_boosted_backtest_does_not_leak_test_data_into_training(spark):
    backtest_df = backtest_boosted(
        make_silver_df(spark, *make_monthly_lines([5.0] * 9 + [900.0, 800.0])),
        FAST_BOOSTING,
    )
    assert {row.predicted for row in backtest_df.collect()} == {5.0}
