"""Scratch storage in the cluster's shared checkpoint directory."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import session_settings
from tillhouse.sources.filesystem import get_hadoop_fs_and_path, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


@cache
def _get_local_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tillhouse-")


@cache
def _warn_about_local_root(root: str) -> None:
    log.warning(
        "%s is on the local file system. Results will be lost unless every executor mounts it.",
        root,
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    on_cluster = spark.sparkContext.master.partition("[")[0] != "local"
    if root:
        if on_cluster and qualify_path(spark, root).startswith("file:"):
            _warn_about_local_root(root)
        return root.rstrip("/")
    if on_cluster:
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/tillhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so that it is computed only once.

    The result survives executor loss, is consistent across reads, and has size statistics for join planning.
    """
    return _store(rows, new_scratch_path(rows.sparkSession, "rows"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as the query finishes."""
    return session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits.

    Each step's shuffle files are deleted once its table is written, so a long job keeps only one step's at a time.
    """
    folder = new_scratch_path(spark, "steps")
    try:
        with eager_shuffle_cleanup(spark):
            yield lambda rows: _store(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
