"""Full-size tests for the 200-tree GBT jobs. Spark scheduling dominates their runtime, so all six run concurrently."""

import math

import numpy as np
import pytest

from tests.support import assert_beats_majority_baseline, assert_same_rows, run_sql
from tillhouse.ml.features import FEATURES
from tillhouse.queries import classifiers, forecasts, streams
from tillhouse.queries.classifiers_sql import CLEAN_EXTRACT
from tillhouse.queries.silver_sql import clean_fields
from tillhouse.threads import map_concurrently

JOBS = [
    classifiers.profit_classifier_gbt,
    classifiers.feature_importance,
    forecasts.sales_forecast_gbt,
    forecasts.forecast_next_month,
    forecasts.forecast_by_category,
    streams.stream_profit_scoring,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return dict(
        zip(JOBS, map_concurrently(spark, lambda job: job(spark, data_dir), JOBS))
    )


def test_classifier_scores_all_records_and_beats_baseline_on_test_split(
    results, data_dir
):
    scored_df = results[classifiers.profit_classifier_gbt]
    expected = run_sql(
        data_dir, f"SELECT row_id, (profit > 0)::INT FROM ({CLEAN_EXTRACT})"
    )
    assert_same_rows(scored_df.select("row_id", "label"), expected)
    test_pdf = scored_df.filter("split = 'test'").toPandas()
    assert 0.17 <= len(test_pdf) / len(expected) <= 0.23
    assert_beats_majority_baseline(test_pdf)


def test_discount_has_highest_feature_importance(results):
    importances = dict(results[classifiers.feature_importance].collect())
    assert (
        tuple(importances) == FEATURES
        and min(importances.values()) >= 0
        and sum(importances.values()) == pytest.approx(1)
    )
    assert max(importances, key=importances.get) == "discount"


def test_stream_scores_each_record_once_and_beats_baseline(results, data_dir):
    scored_df = results[streams.stream_profit_scoring]
    expected_sql = f"SELECT row_id, load_date, ((profit > 0) IS TRUE)::INT FROM ({clean_fields('bronze_lines')})"
    assert_same_rows(
        scored_df.select("row_id", "load_date", "label"),
        run_sql(data_dir, expected_sql),
    )
    assert_beats_majority_baseline(scored_df.toPandas())


def test_backtest_fits_training_split_and_reports_consistent_metrics(results, data_dir):
    backtest_pdf = (
        results[forecasts.sales_forecast_gbt].orderBy("year", "month").toPandas()
    )
    monthly_sales_sql = f"SELECT year(order_date), month(order_date), sum(sales) FROM ({CLEAN_EXTRACT}) GROUP BY ALL"
    totals = sorted(run_sql(data_dir, monthly_sales_sql))
    assert backtest_pdf[["year", "month", "sales"]].to_numpy() == pytest.approx(
        np.array(totals[:-1])
    )
    assert list(backtest_pdf.actual) == pytest.approx(
        [sales for *_, sales in totals[1:]]
    )

    train = backtest_pdf[backtest_pdf.split == "train"]
    test = backtest_pdf[backtest_pdf.split == "test"]
    assert len(test) == math.ceil(len(backtest_pdf) / 5)
    assert list(backtest_pdf.time_index) == [*range(len(train)), *range(len(test))]
    assert (
        np.sqrt(((train.actual - train.predicted) ** 2).mean())
        <= train.actual.std(ddof=0) / 2
    )
    mse = ((test.actual - test.predicted) ** 2).mean()
    assert set(backtest_pdf.test_rmse) == {round(np.sqrt(mse), 2)}
    assert set(backtest_pdf.test_r2) == {round(1 - mse / test.actual.var(ddof=0), 3)}


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (forecasts.forecast_next_month, "NULL"),
        (forecasts.forecast_by_category, "category"),
    ],
)
def test_forecasts_extend_each_series_and_stay_near_historical_range(
    results, data_dir, job, key
):
    histories = run_sql(
        data_dir,
        f"""SELECT key, strftime(max(month), '%Y-%m'), strftime(max(month) + INTERVAL 1 MONTH, '%Y-%m'),
            list(sales ORDER BY month)
        FROM (
            SELECT {key} AS key, date_trunc('month', order_date) AS month, sum(coalesce(sales, 0)) AS sales
            FROM silver_lines WHERE order_date IS NOT NULL GROUP BY ALL
        ) GROUP BY key""",
    )
    summary_df = results[job].selectExpr(
        key, "last_month", "forecast_month", "last_sales", "examples"
    )
    assert_same_rows(
        summary_df,
        [(*labels, sales[-1], len(sales) - 1) for *labels, sales in histories],
    )
    targets = [amount for *_, sales in histories for amount in sales[1:]]
    margin = (max(targets) - min(targets)) / 2
    assert (
        results[job]
        .toPandas()
        .forecast_sales.between(min(targets) - margin, max(targets) + margin)
        .all()
    )
