"""Tests comparing multi-step jobs with their individual steps or a Python reference. The jobs run concurrently."""

import json
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.support import run_sql, make_silver_df
from tests.test_assistant import reference_embedding, brute_force_top_k
from tillhouse.ml.profit_classifier import ProfitModel, boosted_trees
from tillhouse.ml.training import BoostingParams
from tillhouse.plans.release import MODELS_TABLE, release_models
from tillhouse.queries import gold_sql
from tillhouse.queries.silver_sql import MERGED_LINES

STAR_SQL = {
    "star_fact": gold_sql.FACT,
    "star_order": gold_sql.DIM_ORDER,
    "star_customer": gold_sql.DIM_CUSTOMER,
    "star_product": gold_sql.DIM_PRODUCT,
    "star_region": gold_sql.DIM_REGION,
}
FAST_BOOSTING = BoostingParams(depth=2, trees=3)


def build_reference_star(lines_sql, data_dir, folder):
    """Build a star schema from ``lines_sql`` with DuckDB, write it to ``folder`` and return that path."""
    folder.mkdir()
    run_sql(
        data_dir, f"COPY ({lines_sql}) TO '{folder}/silver_lines.parquet'; SELECT 1"
    )
    for table, query in STAR_SQL.items():
        run_sql(folder, f"COPY ({query}) TO '{folder}/{table}.parquet'; SELECT 1")
    return folder


def reference_top_hits(data_dir, texts, extra_questions=()):
    weights = dict(run_sql(data_dir, "FROM encoder_tokens"))
    questions = [
        *run_sql(data_dir, "SELECT question_id, question FROM chat_questions"),
        *extra_questions,
    ]
    chunks = [(*key, reference_embedding(text, weights)) for key, text in texts.items()]
    return brute_force_top_k(
        chunks,
        [(key, reference_embedding(question, weights)) for key, question in questions],
        30,
    )


def test_release_saves_models_with_metrics_matching_test_split(spark, warehouse):
    order_dates = [date(2020 + n % 30 // 12, 1 + n % 30 % 12, 1) for n in range(300)]
    rows = [
        {
            "row_id": n,
            "order_date": day,
            "ship_date": day,
            "sales": n,
            "discount": n % 7 / 10,
            "profit": 3.5 - n % 7,
        }
        for n, day in enumerate(order_dates)
    ]
    assert release_models(
        warehouse, make_silver_df(spark), boosted_trees(FAST_BOOSTING), FAST_BOOSTING
    ).isEmpty()
    predictions_pdf = release_models(
        warehouse,
        make_silver_df(spark, *rows),
        boosted_trees(FAST_BOOSTING),
        FAST_BOOSTING,
    ).toPandas()
    profit_pdf, forecast_pdf = (
        predictions_pdf[predictions_pdf.model == model]
        for model in ("profit", "forecast")
    )
    assert len(profit_pdf) == 300 and Counter(forecast_pdf.split) == {
        "train": 23,
        "test": 6,
        "next": 1,
    }
    assert (
        (profit_pdf.predicted == profit_pdf.actual).all()
        and set(profit_pdf.accuracy) == {1}
        and profit_pdf.r2.isna().all()
    )
    test_pdf = forecast_pdf[forecast_pdf.split == "test"]
    assert set(forecast_pdf.rmse) == {
        round(np.sqrt(((test_pdf.actual - test_pdf.predicted) ** 2).mean()), 2)
    }

    published = warehouse.read("gold.forecast_next_month").first()
    assert [published.forecast_sales] == list(
        forecast_pdf[forecast_pdf.split == "next"].predicted
    )
    assert {published.test_rmse} == set(forecast_pdf.rmse)
    model_paths = dict(warehouse.read(MODELS_TABLE).select("model", "folder").collect())
    assert (
        ProfitModel.load(spark, model_paths["profit"])
        .score(make_silver_df(spark, rows[6]))
        .first()
        .prediction
        == 0
    )
