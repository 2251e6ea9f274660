"""Helpers for keeping intermediate results on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lagwood.session import is_single_machine

_COMPLETE_MARKER = "_COMPLETE"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="lagwood-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/lagwood/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when its :func:`scratch_scope` ends, or else on exit."""
    folder = new_folder_path(spark, "scratch")
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside this context when it exits."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created in this run."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
    filesystem.cancelDeleteOnExit(path)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it can be reused without recomputation.

    To outlive the current scope, pass an unused ``scratch_dir`` from :func:`create_scratch_folder`.
    """
    spark = df.sparkSession
    folder = f"{scratch_dir or create_scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def get_local_path(spark: SparkSession, folder: str) -> str | None:
    """Return a folder's local filesystem path, or None if it is in HDFS or an object store."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    uri = filesystem.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    resolved = (
        _resolve_hadoop_path(spark, str(location)) for location in (left, right)
    )
    return (
        len(
            {filesystem.makeQualified(path).toString() for filesystem, path in resolved}
        )
        == 1
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isDirectory(path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a marker file indicating that ``folder`` is fully written."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{_COMPLETE_MARKER}")
    filesystem.createNewFile(path)


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that were marked complete."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{_COMPLETE_MARKER}")
    markers = filesystem.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop FileSystem and Path, resolved the same way as in Spark's writers."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
