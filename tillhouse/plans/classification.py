"""Classifier jobs: train and evaluate with a holdout set, or train on the full dataset and save the model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ml.features import FEATURES, build_category_codes, profit_label
from tillhouse.ml.metrics import classification_report
from tillhouse.ml.profit_classifier import (
    IMPORTANCE_SCHEMA,
    Learner,
    ProfitModel,
    fit_profit_model,
)
from tillhouse.ml.splits import is_test
from tillhouse.operators.sizing import repartition_for_parallelism
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fit_on_training_split(split_df: DataFrame, learner: Learner) -> ProfitModel:
    """Fit on the training split only. Category codes are built from both the training and holdout rows."""
    return fit_profit_model(
        split_df.filter(~is_test()), build_category_codes(split_df), learner
    )


def compute_feature_importances(split_df: DataFrame, learner: Learner) -> DataFrame:
    """Fit on the training split and return normalized gain importances, or all zeros if that split is empty."""
    dataset = materialize(split_df.select("split", "profit", *FEATURES))
    if dataset.filter(~is_test()).isEmpty():
        return create_local_dataframe(
            dataset.sparkSession,
            [(feature, 0.0) for feature in FEATURES],
            IMPORTANCE_SCHEMA,
        )
    return fit_on_training_split(dataset, learner).feature_importance()


def _fit_and_score(
    split_df: DataFrame, learner: Learner, model_folder: str | None
) -> DataFrame:
    """Encode, fit and score from a materialized projection of the input, so the source is read only once."""
    dataset = materialize(
        repartition_for_parallelism(
            split_df.select("row_id", "split", "profit", *FEATURES)
        )
    )
    if dataset.filter(~is_test()).isEmpty():
        null_scores = {
            "probability": F.lit(None).cast("double"),
            "prediction": F.lit(None).cast("int"),
        }
        return dataset.select(
            "row_id", profit_label().alias("label"), "split"
        ).withColumns(null_scores)
    model = fit_on_training_split(dataset, learner)
    if model_folder:
        model.save(model_folder)
        model = ProfitModel.load(dataset.sparkSession, model_folder)
    return model.score(dataset).select(
        "row_id", "label", "split", "probability", "prediction"
    )


def evaluate_classifier(
    warehouse: Warehouse,
    name: str,
    split_df: DataFrame,
    learner: Learner,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit a model, write the scores for all rows to ``ml.<name>`` and return them.

    Holdout metrics are logged and written to ``ml.<name>_report``. If a new ``model_folder`` is given, the model is
    saved there and reloaded for scoring. Scores are null if the training split is empty.
    """
    scores = warehouse.replace(
        f"ml.{name}", _fit_and_score(split_df, learner, model_folder)
    )
    report = warehouse.replace(
        f"ml.{name}_report", classification_report(scores.filter(is_test()))
    )
    for row in report.collect():
        log.info("%s on the hold-out: %s", name, row.asDict())
    return scores


def train_and_save(train_df: DataFrame, learner: Learner, folder: str) -> None:
    """Fit on the full dataset and save the model, with its category codes, to a new folder."""
    fit_profit_model(train_df, build_category_codes(train_df), learner).save(folder)
