"""Model release job: train, evaluate and save both models, and publish the forecast with its hold-out metrics."""

import uuid
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.ml.boosted_forecast import (
    FORECAST_BOOSTING,
    backtest_boosted,
    forecast_boosted,
)
from tillhouse.ml.features import filter_trainable_lines
from tillhouse.ml.metrics import classification_accuracy
from tillhouse.ml.profit_classifier import Learner
from tillhouse.ml.splits import is_test, random_split
from tillhouse.ml.training import BoostingParams
from tillhouse.plans.classification import evaluate_classifier
from tillhouse.plans.forecasting import forecast_table, report_backtest
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import map_concurrently

MODELS_TABLE = "ml.released_models"

_METRICS = ("accuracy", "r2", "rmse")


def release_models(
    warehouse: Warehouse,
    silver_df: DataFrame,
    learner: Learner,
    boosting_params: BoostingParams = FORECAST_BOOSTING,
) -> DataFrame:
    """Replace the released classifier and forecaster, and return the saved models' predictions for every example.

    Each release saves its models to a new directory. ``MODELS_TABLE`` is written last and records each model's
    current path and hold-out metrics. The published forecast comes from a model refit on all months, which is
    saved as ``next_month`` alongside the backtested model.
    """
    spark = warehouse.spark
    release_dir = f"{warehouse.folder('ml.models')}/{uuid.uuid4().hex}"
    split_df = random_split(filter_trainable_lines(silver_df), ["row_id"])
    run_backtest = partial(
        backtest_boosted, silver_df, boosting_params, f"{release_dir}/forecast"
    )
    training_tasks = [
        lambda: evaluate_classifier(
            warehouse, "profit_scores", split_df, learner, f"{release_dir}/profit"
        ),
        lambda: report_backtest(warehouse, "forecast_backtest", run_backtest()),
        lambda: forecast_boosted(
            silver_df, (), boosting_params, f"{release_dir}/next_month"
        ),
    ]
    scores_df, backtest_df, forecast_df = map_concurrently(spark, call, training_tasks)

    accuracy_df = scores_df.filter(is_test()).agg(
        F.when(F.count("prediction") > 0, classification_accuracy())
    )
    r2, rmse = backtest_df.select("test_r2", "test_rmse").first() or (None, None)
    metric_columns = {
        "test_r2": F.lit(r2).cast("double"),
        "test_rmse": F.lit(rmse).cast("double"),
    }
    forecast_df = warehouse.replace(
        forecast_table(), forecast_df.withColumns(metric_columns)
    )
    metrics = {
        "profit": (accuracy_df.first()[0], None, None),
        "forecast": (None, r2, rmse),
    }
    model_rows = [
        (model, f"{release_dir}/{model}", *metric_values)
        for model, metric_values in metrics.items()
    ]
    schema = "model string, folder string, accuracy double, r2 double, rmse double"
    models_df = warehouse.replace(
        MODELS_TABLE, create_local_dataframe(spark, model_rows, schema)
    )

    predictions_df = (
        scores_df.select(
            F.lit("profit"),
            F.col("row_id").cast("string"),
            "split",
            "label",
            "prediction",
        )
        .union(
            backtest_df.select(
                F.lit("forecast"),
                month_label("year", "month"),
                "split",
                "actual",
                "predicted",
            )
        )
        .union(
            forecast_df.select(
                F.lit("forecast"),
                "last_month",
                F.lit("next"),
                F.lit(None),
                "forecast_sales",
            )
        )
        .toDF("model", "example", "split", "actual", "predicted")
    )
    return predictions_df.join(
        F.broadcast(models_df.select("model", *_METRICS)), "model"
    )
