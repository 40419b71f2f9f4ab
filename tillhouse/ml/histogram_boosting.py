"""Gradient-boosted trees on binned, count-weighted examples, with the loss, splits and leaf values of ``GBTClassifier``.

Spark ML traverses the growing tree for every example at every level. Here the executors cache the examples as columnar
blocks, and each level is one aggregation of counts and gradients per bin. Only the smaller child of a split is
aggregated; its sibling's histogram is derived by subtraction from the parent's.
"""

import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasInputCols, HasWeightCol, Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ml.training import enable_checkpoints, fit_tasks
from tillhouse.sources.filesystem import get_hadoop_fs_and_path

_BATCHES_PER_BLOCK = 10
_MOST_RESULTS_PER_PASS = 16

# Bin indices (one row per feature), example counts (negative for label 0), and current margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Path from the root to a node. Per split: the feature, the last bin on the left, and whether the path goes right.
Path = tuple[tuple[int, int, bool], ...]
# Per node: feature, last bin on the left, left child, value and gain. The right child follows the left one, and a leaf
# is its own left child.
Tree = list[tuple[int, int, int, float, float]]


class BinnedTreesModel(
    Model, HasInputCols, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Boosted tree model that adds a two-class ``probability`` vector to rows of bin indices."""

    trees = Param(Params._dummy(), "trees", "the nodes of each tree")
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits on the way to a leaf"
    )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the total split gain."""
        feature, *_, gain = np.concatenate(self.getOrDefault(self.trees)).T
        gains = np.bincount(feature.astype(int), gain, len(self.getInputCols()))
        return DenseVector(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [np.array(tree) for tree in self.getOrDefault(self.trees)]
        depth = self.getOrDefault(self.maxDepth)

        @F.arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            bins = np.array(columns, np.int32)
            return pa.array(
                (1 + np.tanh(sum(_predict_tree(tree, depth, bins) for tree in trees)))
                / 2
            )

        positive_prob = predict_probability(*self.getInputCols())
        return dataset.withColumn(
            "probability", array_to_vector(F.array(1 - positive_prob, positive_prob))
        )


def fit_histogram_boosting(
    weighted_df: DataFrame, num_bins: dict[str, int], estimator: GBTClassifier
) -> BinnedTreesModel:
    """Fit boosted trees on materialized, count-weighted examples. ``num_bins`` maps each feature to its number of bins."""
    spark = weighted_df.sparkSession
    weight_col = estimator.getWeightCol()
    depth = estimator.getMaxDepth()
    num_rows, num_examples = weighted_df.agg(F.count("*"), F.sum(weight_col)).first()
    # Quantize gradients to multiples of this unit so that double-precision sums are exact regardless of partitioning.
    unit = 2.0 ** (num_examples.bit_length() - 50)
    starts = np.cumsum([0, *num_bins.values()])
    signed_df = weighted_df.select(
        *num_bins, F.col(weight_col) * (2 * F.col(estimator.getLabelCol()) - 1)
    )
    # Range-partition by the feature with the most bins first, so each task's histogram is sparse and cheap to send.
    partitioned_df = signed_df.repartitionByRange(
        fit_tasks(spark, num_rows), *sorted(num_bins, key=num_bins.get, reverse=True)
    )
    blocks = partitioned_df.mapInArrow(_batches_to_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    enable_checkpoints(spark)
    trees, cached_rdds, checkpointed_rdds = [], [], []
    try:
        for iteration in range(estimator.getMaxIter()):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % estimator.getCheckpointInterval() == 0:
                blocks.checkpoint()
                checkpointed_rdds.append(blocks)
            # The first tree fits the labels as -1 and 1 (half their gradients), without shrinkage.
            scale, learning_rate = (
                (unit, estimator.getStepSize()) if iteration else (unit / 2, 1.0)
            )
            trees.append(
                _grow_tree(
                    partial(_aggregate_histograms, blocks, starts, unit),
                    starts,
                    depth,
                    scale,
                    learning_rate,
                )
            )
            _cleanup_blocks(spark, cached_rdds[:-1], checkpointed_rdds[:-1])
            del cached_rdds[:-1], checkpointed_rdds[:-1]
            blocks = blocks.map(partial(_update_margins, np.array(trees[-1]), depth))
    finally:
        _cleanup_blocks(spark, cached_rdds, checkpointed_rdds)
    return BinnedTreesModel()._set(
        inputCols=list(num_bins), weightCol=weight_col, trees=trees, maxDepth=depth
    )


def _cleanup_blocks(
    spark: SparkSession, cached_rdds: Sequence[RDD], checkpointed_rdds: Sequence[RDD]
) -> None:
    """Unpersist cached blocks and delete checkpoint files, which Spark would otherwise keep for the whole session."""
    for blocks in cached_rdds:
        blocks.unpersist()
    for checkpoint_dir in filter(
        None, (blocks.getCheckpointFile() for blocks in checkpointed_rdds)
    ):
        fs, hadoop_path = get_hadoop_fs_and_path(spark, checkpoint_dir)
        fs.delete(hadoop_path, True)


def _batches_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        *features, counts = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        bins = np.array(features, np.min_scalar_type(np.max(features)))
        counts = counts.astype(np.min_scalar_type(-1 - np.abs(counts).max()))
        yield pa.record_batch(
            {"block": [pickle.dumps((bins, counts, np.zeros(len(counts))))]}
        )


def _predict_tree(tree: np.ndarray, depth: int, bins: np.ndarray) -> np.ndarray:
    feature, split_bin, left_child = tree[:, :3].T.astype(np.intp, order="C")
    example_indices = np.arange(bins.shape[1])
    feature_offset = feature * len(example_indices)
    nodes = np.zeros_like(example_indices)
    for _ in range(depth):
        nodes = left_child[nodes] + (
            bins.ravel()[feature_offset[nodes] + example_indices] > split_bin[nodes]
        )
    return tree[:, 3][nodes]


def _update_margins(tree: np.ndarray, depth: int, block: Block) -> Block:
    bins, counts, margins = block
    return bins, counts, margins + _predict_tree(tree, depth, bins)


def _compute_histograms(
    paths: Sequence[Path], starts: np.ndarray, unit: float, blocks: Iterator[Block]
) -> np.ndarray:
    """Sum example counts and quantized gradients per bin for each path. ``starts`` holds each feature's bin offset."""
    histograms = np.zeros((len(paths), 2, starts[-1]))
    for bins, counts, margins in blocks:
        for path, (bin_counts, bin_gradients) in zip(paths, histograms):
            node_mask = np.ones(len(counts), bool)
            for feature, split_bin, is_right in path:
                node_mask &= (
                    bins[feature] > split_bin
                    if is_right
                    else bins[feature] <= split_bin
                )
            example_indices = np.flatnonzero(node_mask) if path else slice(None)
            signed_counts = counts[example_indices].astype(float)
            weights = np.abs(signed_counts)
            weighted_gradients = weights * np.rint(
                (np.sign(signed_counts) - np.tanh(margins[example_indices]))
                * (2 / unit)
            )
            for column, start, end in zip(bins, starts, starts[1:]):
                bin_indices = column[example_indices].astype(np.intp)
                bin_counts[start:end] += np.bincount(bin_indices, weights, end - start)
                bin_gradients[start:end] += np.bincount(
                    bin_indices, weighted_gradients, end - start
                )
    return histograms


def _aggregate_histograms(
    blocks: RDD, starts: np.ndarray, unit: float, paths: Sequence[Path]
) -> np.ndarray:
    """Sum the histograms of all blocks. Partial results are compressed and, with many tasks, merged on the executors."""
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _MOST_RESULTS_PER_PASS)), 1
    )
    partials = blocks.mapPartitions(
        lambda partition: [
            _compress_histograms(_compute_histograms(paths, starts, unit, partition))
        ]
    )
    merged = partials.treeReduce(
        lambda a, b: _compress_histograms(
            _decompress_histograms(a) + _decompress_histograms(b)
        ),
        reduce_depth,
    )
    return _decompress_histograms(merged).reshape(len(paths), 2, -1).astype(float)


def _compress_histograms(histograms: np.ndarray) -> bytes:
    return zlib.compress(histograms.astype("<i8"), 1)


def _decompress_histograms(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed), "<i8")


def _find_best_split(
    histogram: np.ndarray, starts: np.ndarray
) -> tuple[int, int, float, np.ndarray]:
    """Return the feature, last left bin, gain and left-child totals of the split that most reduces squared error."""
    total = histogram[:, : starts[1]].sum(axis=1, keepdims=True)
    left = np.hstack(
        [
            feature_histogram.cumsum(axis=1)
            for feature_histogram in np.hsplit(histogram, starts[1:-1])
        ]
    )
    right = total - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] / total[0] * mean_diff**2
    best_bin = gains.argmax()
    feature = np.searchsorted(starts, best_bin, "right") - 1
    return (
        int(feature),
        int(best_bin - starts[feature]),
        float(gains[best_bin]),
        left[:, best_bin],
    )


def _grow_tree(
    get_histograms: Callable[[Sequence[Path]], np.ndarray],
    starts: np.ndarray,
    depth: int,
    scale: float,
    learning_rate: float,
) -> Tree:
    """Grow one regression tree on the gradients times ``scale``, shrinking its leaf values by ``learning_rate``."""
    tree = []

    def add_leaf(num_examples: float, gradient_sum: float) -> None:
        tree.append(
            (
                0,
                int(starts[-1]),
                len(tree),
                float(gradient_sum / num_examples * scale * learning_rate),
                0.0,
            )
        )

    (root_histogram,) = get_histograms([()])
    add_leaf(*root_histogram[:, : starts[1]].sum(axis=1))
    leaves = [(0, (), root_histogram)]
    for level in range(1, depth + 1):
        splits = []
        for node, path, histogram in leaves:
            feature, split_bin, gain, left = _find_best_split(histogram, starts)
            if gain > 0:
                right = histogram[:, : starts[1]].sum(axis=1) - left
                children = [
                    (len(tree) + is_right, (*path, (feature, split_bin, is_right)))
                    for is_right in (False, True)
                ]
                splits.append(
                    (*(children if left[0] <= right[0] else children[::-1]), histogram)
                )
                tree[node] = (feature, split_bin, len(tree), 0.0, gain * scale**2)
                add_leaf(*left)
                add_leaf(*right)
        if not splits or level == depth:
            break
        leaves = []
        for (smaller, larger, parent_histogram), smaller_histogram in zip(
            splits, get_histograms([path for (_, path), *_ in splits])
        ):
            leaves += [
                (*smaller, smaller_histogram),
                (*larger, parent_histogram - smaller_histogram),
            ]
    return tree
