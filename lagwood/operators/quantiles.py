"""Order statistics, computed exactly by ranking or approximately with quantile sketches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwood.functions.normal import normal_quantile
from lagwood.functions.numeric import is_finite
from lagwood.functions.shaping import double_array_literal, evaluate_once
from lagwood.operators.correlation import fit_lines
from lagwood.operators.groups import Groups
from lagwood.operators.running import group_size, position
from lagwood.operators.sequences import Sequences

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# A sketch with accuracy k has a rank error of at most n / k.
_QUARTILE_ACCURACY = 4_000
_CURVE_ACCURACY = 20_000
# Number of rows sampled for bucket boundaries. The choice of sample does not affect the result.
_BOUNDARY_SAMPLE_ROWS = 4_096


def rank_values(groups: Groups, column: str, tiebreak: Sequence[str]) -> DataFrame:
    """Rank each group's finite values, adding a zero-based ``position`` and their count ``n``."""
    ordered = Sequences.ordered(groups.where(is_finite(column)), column, *tiebreak)
    return ordered.with_running(position=position(), n=group_size()).rows


def cut_points(
    groups: Groups,
    column: str,
    tiebreak: Sequence[str],
    steps: Sequence[int],
    n_steps: int,
) -> DataFrame:
    """Return each group's ``cuts``: the midpoint-interpolated quantiles at ``step / n_steps``.

    Only the rows adjacent to a quantile boundary are collected, regardless of group size.
    """
    values, max_rank = F.col("values"), F.col("n") - 1
    step_offset = (F.col("position") + 1) * n_steps % F.greatest(max_rank, F.lit(1))

    def interpolate_midpoint(step: Column) -> Column:
        lower_rank = F.floor(step * max_rank / n_steps)
        return values[lower_rank] / 2 + values[F.least(lower_rank + 1, max_rank)] / 2

    return (
        rank_values(groups, column, tiebreak)
        .where(step_offset <= 2 * n_steps)
        .groupBy(*groups.keys, "n")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", column))).alias(
                "values"
            )
        )
        .select(
            *groups.keys,
            F.transform(double_array_literal(steps), interpolate_midpoint).alias(
                "cuts"
            ),
        )
    )


def pooled_cut_points(
    df: DataFrame,
    columns: Sequence[str],
    row_hash: str,
    steps: Sequence[int],
    n_steps: int,
) -> np.ndarray:
    """Return ungrouped :func:`cut_points` of a materialized table, with shape (columns, steps).

    A histogram pass finds the buckets that contain the target ranks, so only the values in
    those buckets are shuffled and ranked.
    """

    def iter_sorted_finite(table: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
        for column in table.columns:
            x = column.to_numpy(zero_copy_only=False)
            yield np.sort(x[np.isfinite(x)])

    double_cols = [F.col(name).cast("double") for name in columns]
    sample = (
        df.orderBy(row_hash).limit(_BOUNDARY_SAMPLE_ROWS).select(*double_cols).toArrow()
    )
    boundaries = [np.unique(x) for x in iter_sorted_finite(sample)]
    shape = len(columns), _BOUNDARY_SAMPLE_ROWS + 1

    def count_by_bucket(index: int, sorted_x: np.ndarray) -> np.ndarray:
        sizes = np.diff(
            sorted_x.searchsorted(boundaries[index]), prepend=0, append=len(sorted_x)
        )
        return np.pad(sizes, (0, shape[1] - len(sizes)))

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += [
                count_by_bucket(*column)
                for column in enumerate(iter_sorted_finite(batch))
            ]
        yield pa.record_batch(
            {"stretch": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = df.select(*double_cols).mapInArrow(
        build_histogram, "stretch bigint, n bigint"
    )
    totals = partial_counts.groupBy("stretch").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.int64)
    counts.put(totals["stretch"].to_numpy(), totals["n"].to_numpy())
    if not counts.any(axis=1).all():
        raise ValueError(f"One of {', '.join(columns)} has no finite value.")

    # Ranks, like bucket IDs, are numbered consecutively across all columns.
    ends = counts.cumsum()
    max_ranks = counts.sum(axis=1, keepdims=True) - 1
    starts = ends - counts.ravel()
    lower_ranks = np.array(steps) * max_ranks // n_steps
    ranks = (
        starts.reshape(shape)[:, :1]
        + [lower_ranks, np.minimum(lower_ranks + 1, max_ranks)]
    ).ravel()
    target_buckets = ends.searchsorted(ranks, side="right")
    is_target = np.isin(np.arange(counts.size), target_buckets)

    def filter_target_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, x in enumerate(iter_sorted_finite(batch)):
                bucket_ids = np.repeat(
                    index * shape[1] + np.arange(shape[1]), count_by_bucket(index, x)
                )
                yield pa.record_batch({"stretch": bucket_ids, "x": x}).filter(
                    is_target[bucket_ids]
                )

    rank_lookup = {
        "spot": np.arange(len(ranks)),
        "stretch": target_buckets,
        "at": ranks - starts[target_buckets],
    }
    order_stats = (
        df.select(*double_cols)
        .mapInArrow(filter_target_buckets, "stretch bigint, x double")
        .groupBy("stretch", "x")
        .agg(F.count("*").alias("n"))
        .withColumn("end", F.sum("n").over(Window.partitionBy("stretch").orderBy("x")))
        .join(
            F.broadcast(df.sparkSession.createDataFrame(pa.table(rank_lookup))),
            "stretch",
        )
        .where(F.col("at").between(F.col("end") - F.col("n"), F.col("end") - 1))
        .toArrow()
    )
    lower, upper = (
        order_stats.sort_by("spot")["x"].to_numpy().reshape(2, len(columns), len(steps))
    )
    return lower / 2 + upper / 2


def describe(groups: Groups, column: str, tiebreak: Sequence[str]) -> DataFrame:
    """Return each group's count, mean, sample standard deviation, min, max and exact quartiles.

    Spark's ``percentile`` collects a group's values in one task. Ranking avoids that, and only
    the two rows adjacent to each quartile are needed for interpolation.
    """

    def interpolate_quantile(q: float) -> Column:
        fractional_rank = q * (F.col("n") - 1)
        lower = F.max(
            F.when(F.col("position") == F.floor(fractional_rank), F.col(column))
        )
        upper = F.max(
            F.when(F.col("position") == F.ceil(fractional_rank), F.col(column))
        )
        return lower + (upper - lower) * F.max(
            fractional_rank - F.floor(fractional_rank)
        )

    return (
        rank_values(groups, column, tiebreak)
        .groupBy(*groups.keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("std"),
            F.min(column).alias("min"),
            *(interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()),
            F.max(column).alias("max"),
        )
    )


def describe_approx(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Like :func:`describe` in one aggregation, with approximate quartiles and ``n_infinite``."""
    value = F.when(is_finite(column), F.col(column))
    quartiles = F.percentile_approx(value, list(QUARTILES.values()), _QUARTILE_ACCURACY)
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.count_if(~is_finite(column)).alias("n_infinite"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(value).alias("max"),
    )


def describe_columns_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Describe several columns in one pass, one row per ``column_name`` even for empty input."""
    null_row_df = df.sparkSession.range(1).select(
        *(F.lit(None).alias(name) for name in columns)
    )
    long_df = (
        df.select(*columns)
        .union(null_row_df)
        .unpivot([], list(columns), "column_name", "x")
    )
    return describe_approx(long_df, "x", ["column_name"])


def normal_qq_points(groups: Groups, column: str, tiebreak: Sequence[str]) -> DataFrame:
    """Pair each group's sorted values with normal quantiles; ``position`` is one-based.

    The probabilities are the medians of uniform order statistics, following Filliben (1975).
    """
    rank, n = F.col("position") + 1, F.col("n")
    max_probability = F.pow(0.5, 1 / n)
    probability = (
        F.when(rank == n, max_probability)
        .when(rank == 1, 1 - max_probability)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    return (
        rank_values(groups, column, tiebreak)
        .withColumn("p", probability)
        .withColumn("theoretical", normal_quantile(F.col("p")))
        .select(
            *groups.keys,
            rank.alias("position"),
            evaluate_once(F.col("theoretical")).alias("theoretical"),
            F.col(column).alias("observed"),
        )
    )


def normal_qq_line(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a line to Q-Q points; ``r`` near 1 indicates an approximately normal distribution."""
    lines = fit_lines(points, "theoretical", "observed", keys)
    return lines.select(*keys, "n", "slope", "intercept", "r")


def normal_qq_curve_approx(df: DataFrame, column: str, steps: int = 1000) -> DataFrame:
    """Return a Q-Q curve of ``steps - 1`` points for a whole table, from one quantile sketch."""
    probabilities = double_array_literal(point / steps for point in range(1, steps))
    quantiles_df = df.where(is_finite(column)).agg(
        F.count("*").alias("n"),
        F.percentile_approx(column, probabilities, _CURVE_ACCURACY).alias("quantiles"),
    )
    point = F.col("index") + 1
    return (
        quantiles_df.select("n", F.posexplode("quantiles").alias("index", "observed"))
        .withColumns({"point": point, "p": point / steps})
        .select(
            "point",
            "p",
            "n",
            normal_quantile(F.col("p")).alias("theoretical"),
            "observed",
        )
    )
