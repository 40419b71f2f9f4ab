"""Tests for features, train/test splits, metrics and the classifiers that are quick to fit."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_beats_majority_baseline,
    assert_same_rows,
    make_silver_df,
)
from tillhouse.ml.features import (
    UNSEEN_CODE,
    build_category_codes,
    encode_categories,
    build_profit_features,
)
from tillhouse.ml.metrics import classification_report
from tillhouse.ml.profit_classifier import (
    ProfitModel,
    boosted_trees,
    fit_profit_model,
    logistic_regression,
)
from tillhouse.ml.profit_odds import L2_PENALTY, compute_profit_odds_ratios
from tillhouse.ml.splits import random_split
from tillhouse.ml.training import BoostingParams
from tillhouse.plans.classification import (
    evaluate_classifier,
    fit_on_training_split,
    compute_feature_importances,
)
from tillhouse.queries import classifiers
from tillhouse.queries.inputs import read_silver_lines
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe

DEFAULT_DATES = {"order_date": date(2020, 1, 1), "ship_date": date(2020, 1, 2)}
FAST_BOOSTING = BoostingParams(depth=2, trees=3)


@pytest.mark.parametrize(
    ("inline_codes", "size_settings"),
    [(100, {}), (2, {}), (2, NO_BROADCAST)],
    ids=["inline", "broadcast", "shuffle"],
)
def test_category_codes_follow_unicode_code_point_order(
    spark, monkeypatch, inline_codes, size_settings
):
    monkeypatch.setattr("tillhouse.ml.features.MAX_INLINE_CODES", inline_codes)
    values = ["", "B", None, "a", "\N{FULLWIDTH DIGIT ONE}", "\N{SHOPPING TROLLEY}"]
    train_df = make_silver_df(
        spark, *({"region": value} for value in [*values, "Unknown", "a"])
    )
    with session_settings(spark, size_settings):
        codes = build_category_codes(train_df, ["region"])
        encoded_df = encode_categories(
            train_df.union(make_silver_df(spark, {"region": "new"})), codes, ["region"]
        )
        actual = dict(encoded_df.select("region", "region_code").collect())
    assert actual == {value: code for code, value in enumerate(values)} | {
        "Unknown": 2,
        "new": UNSEEN_CODE,
    }


def test_features_label_positive_profit_and_drop_rows_missing_dates_or_id(spark):
    rows = [
        DEFAULT_DATES | {"row_id": row_id, "profit": profit}
        for row_id, profit in enumerate([0.01, 0.0, -1.0, None])
    ]
    features_df = build_profit_features(
        make_silver_df(spark, *rows, DEFAULT_DATES, {"row_id": 9, "region": "A"})
    )
    expected = [(0, 0.0, 0, 1), (1, 0.0, 0, 0), (2, 0.0, 0, 0), (3, 0.0, 0, 0)]
    assert_same_rows(
        features_df.select("row_id", "sales", "region_code", "profit_label"), expected
    )


def test_random_split_is_uniform_and_depends_only_on_ids_and_seed(spark, data_dir):
    lines_df = read_silver_lines(spark, data_dir)
    split_by_id = dict(classifiers.random_split(spark, data_dir).collect())
    repartitioned_df = random_split(lines_df.repartition(5), ["row_id"])
    assert split_by_id == dict(repartitioned_df.select("row_id", "split").collect())
    assert split_by_id != dict(
        random_split(lines_df.select("row_id"), ["row_id"], seed=1).collect()
    )
    counts_df = repartitioned_df.cube("region", "order_year").agg(
        F.count("*"), F.count_if(F.col("split") == "test")
    )
    for *_, row_count, test_count in counts_df.collect():
        assert abs(test_count - row_count / 5) <= 1 + 2 * math.sqrt(row_count)


def test_metrics_are_zero_for_unpredicted_class(spark):
    scored_df = create_local_dataframe(
        spark, [(1, 1), (1, 1), (0, 1)], "label int, prediction int"
    )
    assert_same_rows(
        classification_report(scored_df),
        [
            ("0", 0.0, 0.0, 0.0, 1, 0.667),
            ("1", 2 / 3, 1.0, 0.8, 2, 0.667),
            ("macro", 1 / 3, 0.5, 0.4, 3, 0.667),
            ("weighted", 4 / 9, 2 / 3, 1.6 / 3, 3, 0.667),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [classifiers.profit_classifier_forest, classifiers.profit_classifier_logistic],
)
def test_classifier_beats_baseline_on_test_split(spark, data_dir, job):
    scores = job(spark, data_dir).toPandas()
    assert (
        scores.row_id.is_unique
        and len(scores) == classifiers.profit_feature_frame(spark, data_dir).count()
    )
    assert 0.17 <= (scores.split == "test").mean() <= 0.23
    assert_beats_majority_baseline(scores[scores.split == "test"])


@pytest.mark.parametrize(
    "learner",
    [lambda: boosted_trees(FAST_BOOSTING), logistic_regression],
    ids=["trees", "logistic"],
)
def test_reloaded_model_matches_original_on_nulls_and_unseen_categories(
    spark, tmp_path, learner
):
    lines_df = make_silver_df(
        spark,
        *(
            {"discount": n / 40, "profit": 20.0 - n, "region": "AB"[n % 2]}
            for n in range(40)
        ),
    )
    model = fit_profit_model(lines_df, build_category_codes(lines_df), learner())
    model.save(str(tmp_path / "model"))
    new_lines_df = make_silver_df(
        spark,
        {"row_id": 1, "region": "new"},
        {"row_id": 2, "discount": 20.0, "sales": 1e12},
    )
    scored_df = ProfitModel.load(spark, str(tmp_path / "model")).score(new_lines_df)
    assert dict(scored_df.select("row_id", "prediction").collect()) == {1: 1, 2: 0}
    assert_same_rows(scored_df, model.score(new_lines_df))


def test_detects_losses_confined_to_upper_tail_of_sales(spark):
    lines_df = make_silver_df(
        spark, *({"sales": 1.003**n, "profit": 4939.5 - n} for n in range(5_000))
    )
    scored_df = fit_profit_model(
        lines_df, build_category_codes(lines_df), boosted_trees(FAST_BOOSTING)
    ).score(lines_df)
    confusion_matrix = {
        (label, prediction): n
        for label, prediction, n in scored_df.groupBy("label", "prediction")
        .count()
        .collect()
    }
    assert confusion_matrix[0, 0] >= 50 and confusion_matrix.get((1, 0), 0) <= 10


def test_boosting_on_weighted_bins_matches_row_level_training(spark, tmp_path):
    rows = [
        {
            "discount": n % 8 / 10,
            "region": "AB"[n % 3 % 2],
            "profit": n % 11 - n % 8 - n % 3,
        }
        for n in range(900)
    ]
    lines_df = make_silver_df(spark, *rows)
    codes = build_category_codes(lines_df)
    binned_model, row_level_model = (
        fit_profit_model(
            lines_df, codes, boosted_trees(BoostingParams(2, 3, bins=bins))
        )
        for bins in (8, 256)
    )
    assert binned_model.pipeline.stages[-1].getWeightCol() == "count"
    binned_model.save(str(tmp_path / "model"))
    assert_same_rows(
        ProfitModel.load(spark, str(tmp_path / "model")).score(lines_df),
        row_level_model.score(lines_df),
    )
    assert_same_rows(
        binned_model.feature_importance(), row_level_model.feature_importance()
    )


def test_high_cardinality_feature_is_binned_by_quantile(spark):
    lines_df = make_silver_df(
        spark, *({"sales": 1.003**n, "profit": 1874.5 - n} for n in range(2_000))
    )
    model = fit_profit_model(
        lines_df,
        build_category_codes(lines_df),
        boosted_trees(BoostingParams(2, 3, bins=16)),
    )
    assert model.score(lines_df).filter("label != prediction").count() <= 10


def test_single_class_model_predicts_that_class_with_zero_importances(spark):
    lines_df = make_silver_df(spark, {"sales": 1.0}, {"sales": 2.0})
    model = fit_profit_model(
        lines_df, build_category_codes(lines_df), boosted_trees(FAST_BOOSTING)
    )
    assert {row.prediction for row in model.score(lines_df).collect()} == {0}
    assert [row.importance for row in model.feature_importance().collect()] == [0.0] * 8


def test_importances_identify_predictive_feature_and_are_zero_for_empty_input(spark):
    lines_df = make_silver_df(
        spark,
        *({"row_id": n, "discount": n / 40, "profit": 20.0 - n} for n in range(40)),
    )
    split_df = random_split(lines_df, ["row_id"])
    importances = dict(
        compute_feature_importances(split_df, boosted_trees(FAST_BOOSTING)).collect()
    )
    assert len(importances) == 8 and importances["discount"] == pytest.approx(1)
    assert dict(
        compute_feature_importances(
            split_df.limit(0), boosted_trees(FAST_BOOSTING)
        ).collect()
    ) == dict.fromkeys(importances, 0.0)


def test_empty_input_returns_no_scores_and_raises_on_fit(spark, warehouse):
    empty_df = random_split(make_silver_df(spark), ["row_id"])
    assert evaluate_classifier(
        warehouse, "empty", empty_df, logistic_regression()
    ).isEmpty()
    with pytest.raises(ValueError, match="no lines"):
        fit_on_training_split(empty_df, logistic_regression())


def regularized_gradient(
    lines_pdf: pd.DataFrame, odds_ratios: dict[str, float]
) -> np.ndarray:
    valid_pdf = lines_pdf.dropna(subset=["profit", "region", "ship_days"]).query(
        "0 <= discount <= 1"
    )
    terms = {
        "intercept": 1.0,
        "discount": valid_pdf.discount * 10,
        "ship_days": valid_pdf.ship_days,
        "region": valid_pdf.region,
    }
    design = pd.get_dummies(pd.DataFrame(terms), prefix_sep="=").astype(float)
    assert set(odds_ratios) == set(design.columns)
    weights = np.log([odds_ratios[term] for term in design.columns])
    errors = (1 + np.tanh(design.to_numpy() @ weights / 2)) / 2 - (
        valid_pdf.profit > 0
    ).to_numpy()
    return design.to_numpy().T @ errors / len(valid_pdf) + 2 * L2_PENALTY * weights * (
        design.columns != "intercept"
    )


def test_odds_ratios_minimize_regularized_loss(spark, data_dir):
    odds_ratios = dict(classifiers.profit_driver_odds(spark, data_dir).collect())
    assert (
        np.abs(
            regularized_gradient(
                read_silver_lines(spark, data_dir).toPandas(), odds_ratios
            )
        ).max()
        < 1e-11
    )
    assert odds_ratios["discount"] < 1


def test_odds_ratios_converge_with_separable_labels_and_outlier(spark):
    rng = random.Random(3)
    rows = [
        {
            "discount": n / 50,
            "profit": 10.0 - n,
            "ship_days": rng.randint(0, 7),
            "region": rng.choice(["", "A"]),
        }
        for n in range(60)
    ]
    lines_df = make_silver_df(
        spark,
        *rows,
        {"discount": 0.0, "profit": 1.0, "ship_days": 700_000, "region": "far"},
        {},
    )
    assert (
        np.abs(
            regularized_gradient(
                lines_df.toPandas(),
                dict(compute_profit_odds_ratios(lines_df).collect()),
            )
        ).max()
        < 1e-9
    )
    assert compute_profit_odds_ratios(lines_df.filter("profit > 0")).isEmpty()
