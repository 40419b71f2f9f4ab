"""Gradient boosting on large datasets by aggregating identically binned examples into count-weighted rows.

A tree splits a feature only at the edges of its ``maxBins`` bins. Examples with the same label and the same bin in every
feature therefore reach the same leaves and have the same gradients. Every example contributes to the fit, but the cost
of a pass is bounded by the number of distinct bin combinations in the data.
"""

import math
import sys
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import literal_array
from tillhouse.ml.histogram_boosting import fit_histogram_boosting
from tillhouse.sources.scratch import materialize

_RANK_STEPS_PER_BIN = 20
_SUPPORTED_PARAMS = {"labelCol", "maxBins", "maxDepth", "maxIter", "seed", "stepSize"}


def can_fit_on_bins(classifier: GBTClassifier) -> bool:
    """Return whether :func:`fit_on_bins` supports every set param. Others, such as sampling, need unaggregated rows."""
    return all(
        param.name in _SUPPORTED_PARAMS
        for param in classifier.params
        if classifier.isSet(param)
    )


def fit_on_bins(
    examples: DataFrame, assembler: VectorAssembler, classifier: GBTClassifier
) -> PipelineModel:
    """Fit a binning and boosting pipeline on the assembler's input columns of non-empty, materialized ``examples``."""
    features = assembler.getInputCols()
    label = classifier.getLabelCol()
    max_bins = classifier.getMaxBins()
    bin_columns = [f"{name}_bin" for name in features]
    # Bucketizer requires an interior split even for a constant feature.
    splits = [
        [-math.inf, *(_compute_bin_edges(examples, name, max_bins) or [0.0]), math.inf]
        for name in features
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=features, outputCols=bin_columns
    )
    binned = bucketizer.transform(examples).select(
        *(F.col(name).cast("int").alias(name) for name in bin_columns), label
    )
    weighted = materialize(binned.groupBy(*bin_columns, label).count())
    num_bins = {
        name: len(feature_splits) - 1
        for name, feature_splits in zip(bin_columns, splits)
    }
    return PipelineModel(
        [
            bucketizer,
            fit_histogram_boosting(
                weighted, num_bins, classifier.copy().setWeightCol("count")
            ),
        ]
    )


def _compute_bin_edges(examples: DataFrame, feature: str, max_bins: int) -> list[float]:
    """Return bin edges: midpoints between distinct values for a low-cardinality feature, else approximate quantiles."""
    values = examples.select(F.col(feature).cast("double").alias("value"))
    distinct_values = sorted(
        row.value for row in values.distinct().limit(max_bins + 1).collect()
    )
    if len(distinct_values) <= max_bins:
        edges = [low / 2 + high / 2 for low, high in pairwise(distinct_values)]
    else:
        probabilities = literal_array(
            (step / max_bins for step in range(1, max_bins)), "double"
        )
        edges = values.agg(
            F.percentile_approx("value", probabilities, _RANK_STEPS_PER_BIN * max_bins)
        ).first()[0]
    return sorted({max(edge, -sys.float_info.max) for edge in edges if edge < math.inf})
