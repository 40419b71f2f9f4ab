"""Jobs that prepare training data for, train and evaluate order line profitability classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ml import features, metrics, splits
from tillhouse.ml.profit_classifier import (
    boosted_trees,
    logistic_regression,
    random_forest,
)
from tillhouse.ml.profit_odds import compute_profit_odds_ratios
from tillhouse.plans.classification import (
    evaluate_classifier,
    compute_feature_importances,
)
from tillhouse.plans.extract import export_clean_extract, load_training_lines
from tillhouse.plans.release import release_models
from tillhouse.queries.inputs import (
    get_output_warehouse,
    read_silver_lines,
    extract_archive_table,
)
from tillhouse.schemas import EXTRACT_SCHEMA
from tillhouse.sources.scratch import new_scratch_path

SAFE_DISCOUNT = 0.2


def _split_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract into train and test sets, keyed on all columns because its IDs are not unique."""
    lines_df = load_training_lines(
        spark, extract_archive_table(spark, data_dir, "extract_files")
    )
    split_df = splits.random_split(lines_df, lines_df.columns)
    return split_df.select("row_id", "split", "profit", *features.FEATURES)


def _split_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.random_split(
        features.filter_trainable_lines(read_silver_lines(spark, data_dir)), ["row_id"]
    )


def clean_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the training extract after deduplicating, filling nulls and dropping rows with missing dates.

    Empty columns dropped from the export are returned as null.
    """
    exported_df = export_clean_extract(
        spark,
        extract_archive_table(spark, data_dir, "extract_files"),
        new_scratch_path(spark, "export"),
    )
    return exported_df.to(EXTRACT_SCHEMA)


def profit_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's features and label from the silver lines, encoding categorical features as integers."""
    return features.build_profit_features(read_silver_lines(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, random 80/20 train/test split of the silver lines."""
    return splits.random_split(
        read_silver_lines(spark, data_dir).select("row_id"), ["row_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for a baseline that predicts a profit for discounts up to 20%."""
    baseline_prediction = F.when(F.col("discount") > SAFE_DISCOUNT, 0).otherwise(1)
    scores_df = read_silver_lines(spark, data_dir).select(
        features.profit_label().alias("label"), baseline_prediction.alias("prediction")
    )
    return metrics.classification_report(scores_df)


def profit_classifier_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on 80% of the training extract and score both splits."""
    return evaluate_classifier(
        get_output_warehouse(spark),
        "boosted",
        _split_extract(spark, data_dir),
        boosted_trees(),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the gradient-boosted classifier."""
    return compute_feature_importances(_split_extract(spark, data_dir), boosted_trees())


def profit_classifier_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on 80% of the silver lines with non-null dates and score both splits."""
    return evaluate_classifier(
        get_output_warehouse(spark),
        "forest",
        _split_silver(spark, data_dir),
        random_forest(),
    )


def profit_classifier_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on 80% of the silver lines with non-null dates and score both splits."""
    split_df = _split_silver(spark, data_dir)
    return evaluate_classifier(
        get_output_warehouse(spark), "logistic", split_df, logistic_regression()
    )


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the classifier and forecaster, and return their predictions and hold-out metrics."""
    return release_models(
        get_output_warehouse(spark), read_silver_lines(spark, data_dir), boosted_trees()
    )


def profit_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability odds ratios for discount, shipping days and each region."""
    return compute_profit_odds_ratios(read_silver_lines(spark, data_dir))
