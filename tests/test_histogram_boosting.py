"""Tests that histogram-based boosting matches Spark ML's scores with far less work per example."""

import pickle
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import RDD
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.ml.binning import can_fit_on_bins, fit_on_bins
from tillhouse.ml.training import enable_checkpoints

FEATURE_CARDINALITIES = {"wide": 200, "narrow": 9, "pair": 2, "constant": 1}


def make_noisy_examples(spark, num_rows):
    random_cols = {
        name: F.pmod(F.xxhash64(F.lit(name), "id"), cardinality)
        for name, cardinality in (FEATURE_CARDINALITIES | {"noise": 400}).items()
    }
    label = F.col("wide") + 20 * F.col("narrow") * F.col("pair") + 20 > F.col("noise")
    return (
        spark.range(0, num_rows, 1, 2)
        .withColumns(random_cols)
        .withColumn("label", label.cast("int"))
    )


def learner(num_trees, max_depth):
    assembler = VectorAssembler(
        inputCols=list(FEATURE_CARDINALITIES), outputCol="features"
    )
    return [
        assembler,
        GBTClassifier(maxIter=num_trees, maxDepth=max_depth, maxBins=256),
    ]


def predict_probabilities(model, df):
    return model.transform(df).select("id", vector_to_array(F.col("probability"))[1])


def test_scores_and_importances_match_spark_ml_without_calling_gbt_fit(
    spark, monkeypatch
):
    train_df = make_noisy_examples(spark, 20_000)
    baseline_model = Pipeline(stages=learner(4, 4)).fit(train_df)
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("fitted example by example")
    )
    binned_model = fit_on_bins(train_df, *learner(4, 4))
    assert_same_rows(
        predict_probabilities(binned_model, train_df),
        predict_probabilities(baseline_model, train_df),
    )
    assert list(binned_model.stages[-1].featureImportances) == pytest.approx(
        baseline_model.stages[-1].featureImportances.toArray()
    )


def test_single_class_fit_has_no_splits_and_cleans_up_checkpoints(spark):
    train_df = make_noisy_examples(spark, 500).withColumn("label", F.lit(0))
    enable_checkpoints(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    model = fit_on_bins(train_df, *learner(12, 3))
    assert set(checkpoint_dir.glob("rdd-*")) == checkpoints_before
    assert not any(model.stages[-1].featureImportances)
    assert (
        max(
            probability
            for _, probability in predict_probabilities(model, train_df).collect()
        )
        < 0.1
    )


def test_binned_fit_does_not_support_subsampling(spark):
    assert can_fit_on_bins(learner(2, 2)[1]) and not can_fit_on_bins(
        GBTClassifier(subsamplingRate=0.5)
    )


@pytest.mark.parametrize("most_results", [16, 3], ids=["directly", "in tiers"])
def test_parallel_fit_yields_same_trees_with_bounded_result_size(
    spark, monkeypatch, most_results
):
    train_df = make_noisy_examples(spark, 20_000)
    original_collect = RDD.collect
    monkeypatch.setattr(
        "tillhouse.ml.histogram_boosting._MOST_RESULTS_PER_PASS", most_results
    )

    def fit_with_tasks(num_tasks):
        results = []
        monkeypatch.setattr(
            "tillhouse.ml.histogram_boosting.fit_tasks", lambda *_: num_tasks
        )
        monkeypatch.setattr(
            RDD,
            "collect",
            lambda rdd: results.append(original_collect(rdd)) or list(results[-1]),
        )
        model = fit_on_bins(train_df, *learner(2, 2)).stages[-1]
        return (
            model.getOrDefault("trees"),
            len(pickle.dumps(results)),
            max(map(len, results)),
        )

    (serial_trees, serial_bytes, _), (
        parallel_trees,
        parallel_bytes,
        results_per_pass,
    ) = fit_with_tasks(1), fit_with_tasks(8)
    assert (
        parallel_trees == serial_trees
        and parallel_bytes < 3 * serial_bytes
        and results_per_pass <= most_results
    )
