"""SparkSession setup and helpers for choosing operator parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_MIN_ROWS_PER_TASK = 10_000
_MIN_TASK_SLOTS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings affect query plans only, not results.
PLANNER_DEFAULTS = {
    # Lets the join on (series, time) reuse the series partitioning of adjacent window operations.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Splits skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Removes shuffle files when a query ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("lagwood").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    apply_defaults(spark, PLANNER_DEFAULTS | get_shuffle_partition_defaults(spark))
    return spark


def get_shuffle_partition_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the shuffle partition setting for local mode. Clusters keep Spark's default."""
    return (
        {_SHUFFLE_PARTITIONS: str(get_task_slots(spark))}
        if is_single_machine(spark)
        else {}
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already configured, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return get_task_slots(spark)
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks to plan for, allowing for scale-out on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores if is_single_machine(spark) else get_parallelism(spark), _MIN_TASK_SLOTS
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks for a window or model operation on ``n_rows`` rows."""
    return min(get_parallelism(spark), 1 + n_rows // _MIN_ROWS_PER_TASK)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan that already has partitions for most cores is returned unchanged to avoid a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
