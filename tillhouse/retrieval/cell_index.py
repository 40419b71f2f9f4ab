"""Inverted file (IVF) index: chunks are clustered into cells, and each question probes only its top-scoring cells.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011), for the method.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.ml.splits import SEED
from tillhouse.ml.training import prepare_training_set
from tillhouse.retrieval.search import TOP_K, search_cells
from tillhouse.retrieval.vectors import VECTORS_PER_TASK, as_matrix
from tillhouse.sources.tables import create_local_dataframe

MIN_PROBES = 32
# Keep Parquet pages about the size of a cell so that scans can skip unprobed cells.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "100"}

_SCORES_PER_PRODUCT = 4_000_000


@dataclass(frozen=True)
class ClusteringParams:
    """K-means parameters for clustering an index into cells.

    The cell count is ``cell_factor`` times the square root of the chunk count, capped so that the centroids fit in
    ``broadcast_bytes``. Training runs up to ``passes`` iterations on a sample of about ``examples_per_cell`` chunks
    per cell. All chunks are indexed, not just the sample.
    """

    cell_factor: float = 3.0
    examples_per_cell: int = 20
    passes: int = 5
    broadcast_bytes: int = 256 * 2**20
    seed: int = SEED


def train_centroids(
    index: DataFrame, params: ClusteringParams = ClusteringParams()
) -> DataFrame:
    """Train centroids on a sample of the index and return one ``(cell, centroid)`` row per cell."""
    num_chunks, dim = index.agg(
        F.count("embedding"), F.max(F.array_size("embedding"))
    ).first()
    max_cells = params.broadcast_bytes // (8 * (dim or 1))
    num_cells = max(
        min(round(params.cell_factor * math.sqrt(num_chunks)), max_cells), 2
    )
    vectors = index.select("embedding").dropna()
    sample = vectors.sample(
        min(1.0, num_cells * params.examples_per_cell / max(num_chunks, 1)), params.seed
    )
    training_set = prepare_training_set(sample.distinct())
    centroids = (
        []
        if training_set is None
        else _fit_cluster_centres(training_set, num_cells, params)
    )
    return create_local_dataframe(
        index.sparkSession,
        list(enumerate(centroids)),
        "cell int, centroid array<double>",
    )


def _fit_cluster_centres(
    distinct_vectors: DataFrame, num_cells: int, params: ClusteringParams
) -> list[list[float]]:
    if distinct_vectors.count() <= num_cells:
        return [row.embedding for row in distinct_vectors.collect()]
    kmeans = KMeans(
        k=num_cells,
        initMode="random",
        solver="block",
        maxIter=params.passes,
        seed=params.seed,
    )
    model = kmeans.fit(
        distinct_vectors.select(array_to_vector(F.col("embedding")).alias("features"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _top_cells(centroids: DataFrame, n: int, by_distance: bool) -> Column:
    """Return the top ``n`` cells for each non-null ``embedding``.

    Cells are ranked by Euclidean distance to their centroid if ``by_distance`` is set, otherwise by inner product.
    """
    table = centroids.toArrow().sort_by("cell")
    cells = table["cell"].to_numpy()
    if len(cells) <= n:
        return F.lit(cells.tolist()).cast("array<int>")
    # float32 is enough to assign chunks, but its rounding error could route identical questions to different cells.
    dtype = np.float32 if by_distance else np.float64
    broadcast_centroids = centroids.sparkSession.sparkContext.broadcast(
        as_matrix(table["centroid"]).astype(dtype)
    )

    @F.arrow_udf("array<int>")
    def find_top_cells(embeddings: pa.Array) -> pa.Array:
        centroid_matrix = broadcast_centroids.value
        norm_penalty = (centroid_matrix**2).sum(axis=1) / 2 if by_distance else 0
        vectors = as_matrix(
            embeddings.fill_null([0.0] * centroid_matrix.shape[1])
        ).astype(dtype)
        indices = []
        batch_size = max(_SCORES_PER_PRODUCT // len(centroid_matrix), 1)
        for start in range(0, len(vectors), batch_size):
            costs = (
                norm_penalty - vectors[start : start + batch_size] @ centroid_matrix.T
            )
            indices.append(
                costs.argmin(axis=1)
                if n == 1
                else np.argpartition(costs, n, axis=1)[:, :n]
            )
        return pa.FixedSizeListArray.from_arrays(
            cells[np.concatenate(indices).ravel()], n
        ).cast(pa.list_(pa.int32()))

    return find_top_cells("embedding")


def cluster_by_cell(index: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each embedded chunk to its nearest ``cell`` and sort by it, so scans can skip unprobed files and pages.

    Each partition gets an equal-width range of cell IDs. Sampling for range boundaries would require assigning every
    chunk twice or materializing all vectors.
    """
    nearest_cell = F.get(_top_cells(centroids, 1, by_distance=True), 0)
    assigned = index.dropna(subset=["embedding"]).withColumn("cell", nearest_cell)
    num_tasks = max(
        index.sparkSession.sparkContext.defaultParallelism,
        math.ceil(index.count() / VECTORS_PER_TASK),
    )
    partition_id = F.floor(
        F.col("cell") * (num_tasks / max(centroids.count(), 1))
    ).cast("int")
    return assigned.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "cell"
    )


@dataclass(frozen=True)
class CellIndex:
    """IVF index holding the chunks from :func:`cluster_by_cell` and the centroids of the non-empty cells."""

    centroids: DataFrame
    chunks: DataFrame

    def search(
        self, questions: DataFrame, k: int = TOP_K, num_probes: int | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` chunks per question, with exact scores. More probes improve recall."""
        num_probes = num_probes or max(
            MIN_PROBES, math.isqrt(2 * self.centroids.count())
        )
        # Cells are never empty, so probing k cells yields at least k chunks.
        with_cells = questions.withColumn(
            "cells", _top_cells(self.centroids, max(num_probes, k), by_distance=False)
        )
        return search_cells(self.chunks, with_cells, k)
