"""Shared utilities for iterative Spark ML training."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ml.splits import SEED
from tillhouse.sources.scratch import materialize, get_shared_root

_ROWS_PER_TASK = 15_000
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees."""

    depth: int
    trees: int = 200
    rate: float = 0.1
    seed: int = SEED
    bins: int = 256

    def spark_parameters(self) -> dict[str, float]:
        """Return the hyperparameters as keyword arguments for Spark ML's GBT estimators."""
        return {
            "maxDepth": self.depth,
            "maxIter": self.trees,
            "stepSize": self.rate,
            "seed": self.seed,
            "maxBins": self.bins,
        }


def prepare_training_set(examples_df: DataFrame) -> DataFrame | None:
    """Materialize and repartition examples for hundreds of training passes. Return None if the input is empty.

    Materializing lets Spark reread the examples after an executor is lost instead of recomputing them from the source.
    """
    return partition_for_training(materialize(examples_df))


def partition_for_training(materialized_df: DataFrame) -> DataFrame | None:
    """Repartition materialized examples according to their row count. Return None if the input is empty."""
    enable_checkpoints(materialized_df.sparkSession)
    num_rows = materialized_df.count()
    return (
        materialized_df.repartition(fit_tasks(materialized_df.sparkSession, num_rows))
        if num_rows
        else None
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared root so that training can truncate its growing lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))


def fit_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return the number of tasks for a training pass over ``num_rows`` examples.

    Every task adds scheduling and metrics overhead to every pass, so use at most one task per core unless that would
    make the partitions too large.
    """
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = num_cores * math.ceil(num_rows / (num_cores * _MAX_ROWS_PER_TASK))
    return min(math.ceil(num_rows / _ROWS_PER_TASK), max_tasks)
