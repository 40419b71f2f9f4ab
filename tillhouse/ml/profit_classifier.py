"""Classifiers that predict whether an order line is profitable, trained with Spark ML on every line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ml.binning import can_fit_on_bins, fit_on_bins
from tillhouse.ml.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    add_profit_features,
    code_column,
)
from tillhouse.ml.splits import SEED
from tillhouse.ml.training import BoostingParams, partition_for_training
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

CLASSIFIER_BOOSTING = BoostingParams(depth=6)
IMPORTANCE_SCHEMA = "feature string, importance double"

Learner = Sequence[Estimator | Transformer]

_CODE_COLUMNS = [code_column(name) for name in CATEGORICAL_FEATURES]
_RAW_FEATURES = [*NUMERIC_FEATURES, *_CODE_COLUMNS]
# Smooth, monotonic transforms that compress extreme values so outliers cannot dominate a linear model.
_FEATURE_TRANSFORMS = {"sales": "asinh", "quantity": "asinh", "discount": "tanh"}
# Declare two classes even when the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def boosted_trees(boosting: BoostingParams = CLASSIFIER_BOOSTING) -> Learner:
    """Return pipeline stages for gradient-boosted trees that treat category codes as ordinal features."""
    return [
        VectorAssembler(inputCols=_RAW_FEATURES, outputCol="features"),
        GBTClassifier(**boosting.spark_parameters()),
    ]


def random_forest(
    trees: int = 40, depth: int = 8, seed: int = SEED, bins: int = BoostingParams.bins
) -> Learner:
    """Return pipeline stages for a random forest that treats category codes as ordinal features."""
    return [
        VectorAssembler(inputCols=_RAW_FEATURES, outputCol="features"),
        RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            maxBins=bins,
            featureSubsetStrategy="0.5",
            seed=seed,
        ),
    ]


def logistic_regression(penalty: float = 0.001) -> Learner:
    """Return pipeline stages for logistic regression on one-hot categories and asinh/tanh-transformed numeric features."""
    transform_sql = ", ".join(
        f"{function}({name}) AS {name}_squashed"
        for name, function in _FEATURE_TRANSFORMS.items()
    )
    one_hot_cols = [f"{name}_indicators" for name in CATEGORICAL_FEATURES]
    return [
        SQLTransformer(statement=f"SELECT *, {transform_sql} FROM __THIS__"),
        OneHotEncoder(
            inputCols=_CODE_COLUMNS, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[f"{name}_squashed" for name in _FEATURE_TRANSFORMS]
            + one_hot_cols,
            outputCol="features",
        ),
        LogisticRegression(regParam=penalty),
    ]


@dataclass(frozen=True)
class ProfitModel:
    """A fitted classifier together with the category codes that it was trained on."""

    codes: DataFrame
    pipeline: PipelineModel

    def score(self, lines: DataFrame) -> DataFrame:
        """Add ``label``, the ``probability`` of a profit and the resulting ``prediction`` to cleaned order lines."""
        scored_df = self.pipeline.transform(add_profit_features(lines, self.codes))
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return scored_df.select(*lines.columns, "label", probability).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def feature_importance(self) -> DataFrame:
        """Return each feature's share of the total split gain of a tree model."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return create_local_dataframe(
            self.codes.sparkSession, list(zip(FEATURES, importances)), IMPORTANCE_SCHEMA
        )

    def save(self, folder: str) -> None:
        """Save the model and its category codes to a new folder."""
        self.codes.write.parquet(f"{folder}/codes")
        self.pipeline.save(f"{folder}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ProfitModel":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{folder}/codes"),
            PipelineModel.load(f"{folder}/pipeline"),
        )


def fit_profit_model(
    lines: DataFrame, codes: DataFrame, stages: Learner
) -> ProfitModel:
    """Fit a classifier on all of ``lines``. Raises ``ValueError`` if there are none.

    For boosted trees with up to ``maxBins`` squared examples, Spark ML computes the bins without sampling. Larger
    datasets are pre-binned, so that the many training passes scan weighted bin combinations.
    """
    features_df = materialize(
        add_profit_features(lines, codes).select(*_RAW_FEATURES, "label")
    )
    match stages:
        case [
            VectorAssembler() as assembler,
            GBTClassifier() as gbt,
        ] if can_fit_on_bins(gbt):
            if features_df.count() > gbt.getMaxBins() ** 2:
                return ProfitModel(codes, fit_on_bins(features_df, assembler, gbt))
    train_df = partition_for_training(features_df)
    if train_df is None:
        raise ValueError("There are no lines to train on.")
    return ProfitModel(
        codes,
        Pipeline(stages=list(stages)).fit(
            train_df.withMetadata("label", _BINARY_LABEL_METADATA)
        ),
    )
