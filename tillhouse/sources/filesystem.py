"""File operations that Spark has no Python API for. They work on any Hadoop-compatible file system."""

from contextlib import closing
from urllib.parse import unquote

import pyarrow.fs
from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so that it resolves the same way on every node."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def count_parquet_row_groups(spark: SparkSession, file_url: str) -> int:
    """Read the row group count from a Parquet file's footer, given a URL from ``DataFrame.inputFiles()``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, unquote(file_url))
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def get_arrow_fs_and_path(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified directory. For use in tasks, which have no session."""
    scheme, colon, path = folder.partition(":")
    if not colon or scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path or folder
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
