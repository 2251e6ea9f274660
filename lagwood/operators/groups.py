"""Per-group operations that stay parallel under data skew.

A window partitioned by series processes each series in one task. That is the cheapest plan for
typical series but a bottleneck for a very long one. :class:`Groups` therefore counts rows first
and separates the few heavy groups from the light ones, so each side gets a suitable plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwood.functions.shaping import explode_range
from lagwood.session import get_parallelism, get_task_slots, estimate_task_count
from lagwood.workspace import materialize

# A group is heavy if it exceeds both this row count and this multiple of the rows per task slot.
HEAVY_ROWS_SETTING = "spark.lagwood.heavyGroup.minRows"
HEAVY_SHARE_SETTING = "spark.lagwood.heavyGroup.minTaskShare"
# Above this row count, a group is heavy regardless of its share.
ALWAYS_HEAVY_SETTING = "spark.lagwood.heavyGroup.maxRows"

# Collect and broadcast limits. Beyond them, the smallest groups or keys run in one task each.
_MAX_HEAVY_GROUPS = 10_000
_MAX_HOT_KEYS = 100_000

_GROUP_SIZE_COLUMN = "_group_size"


def heavy_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(HEAVY_ROWS_SETTING, "65536"))


@dataclass(frozen=True)
class SkewProfile:
    """The key hashes of a table's heavy groups, and the total heavy and light row counts."""

    keys: tuple[str, ...]
    heavy_hashes: tuple[int, ...] = ()
    heavy_rows: int = 0
    light_rows: int | None = None

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str]) -> SkewProfile:
        """Profile group sizes in one pre-aggregated pass over the key columns.

        A group is heavy if it is very large, or large and above one task slot's share of all rows.
        If ``df`` comes from :func:`group_sizes`, its precomputed counts are used.
        """
        spark, n = df.sparkSession, F.col("n")
        n_slots = get_task_slots(spark)
        size = (
            F.sum(_GROUP_SIZE_COLUMN)
            if _GROUP_SIZE_COLUMN in df.columns
            else F.count("*")
        )
        # Groups at or below the threshold are aggregated into one row with a null hash.
        largest = (
            df.groupBy(_group_hash(keys).alias("hash"))
            .agg(size.alias("n"))
            .groupBy(F.when(n > heavy_threshold(spark), F.col("hash")).alias("hash"))
            .agg(F.sum(n).alias("n"))
            .orderBy(F.isnotnull("hash"), n.desc(), "hash")
            .take(max(2 * n_slots, _MAX_HEAVY_GROUPS))
        )
        total = sum(row.n for row in largest)
        share_threshold = (
            float(spark.conf.get(HEAVY_SHARE_SETTING, "1")) * total / n_slots
        )
        max_rows = int(spark.conf.get(ALWAYS_HEAVY_SETTING, "500000"))
        candidates = [row for row in largest if row.hash is not None]
        heavy = [row for row in candidates[: 2 * n_slots] if row.n > share_threshold]
        heavy += [row for row in candidates[len(heavy) :] if row.n > max_rows]
        heavy_rows = sum(row.n for row in heavy)
        return cls(
            tuple(keys),
            tuple(row.hash for row in heavy),
            heavy_rows,
            total - heavy_rows,
        )

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into light and heavy rows; the latter is ``None`` if no group is heavy."""
        if not self.heavy_hashes:
            return df, None
        is_heavy = _group_hash(self.keys).isin(*self.heavy_hashes)
        return df.where(~is_heavy), df.where(is_heavy)


@dataclass(frozen=True)
class Groups:
    """A table grouped by key, with light and heavy groups in separate DataFrames.

    ``gathered`` indicates that the light groups are already partitioned by key.
    """

    light: DataFrame
    heavy: DataFrame | None
    census: SkewProfile
    gathered: bool

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], size_source: DataFrame | None = None
    ) -> Groups:
        """Group ``df`` by ``keys``; without keys, the whole table is one group.

        ``size_source`` is a table with the same keys to profile instead of ``df``.
        """
        profile = SkewProfile.take(df if size_source is None else size_source, keys)
        return Groups(*profile.divide(df), profile, gathered=False)

    @staticmethod
    def bounded(df: DataFrame, keys: Sequence[str]) -> Groups:
        """Group a table whose groups are known to be small, skipping skew detection."""
        return Groups(df, None, SkewProfile(tuple(keys)), gathered=False)

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.census.keys

    @property
    def columns(self) -> list[str]:
        """The names of all columns."""
        return self.light.columns

    @property
    def rows(self) -> DataFrame:
        """All rows as one DataFrame."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.select(self.light.columns))

    def alike(self, other: DataFrame) -> Groups:
        """Group another table using the same keys and skew profile."""
        return Groups(*self.census.divide(other), self.census, gathered=False)

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the keys and the given columns as one DataFrame."""
        return self.rows.select(*self.keys, *columns)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to both sides. It may add columns, or filter or duplicate rows."""
        heavy = None if self.heavy is None else transform(self.heavy)
        return replace(self, light=transform(self.light), heavy=heavy)

    def where(self, condition: Column) -> Self:
        """Keep the rows that meet ``condition``."""
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns whose expressions depend only on the current row."""
        return self.map(lambda df: df.withColumns(columns))

    def gather(self) -> Self:
        """Repartition the light groups by key, so later per-group steps share one shuffle.

        The partition count is based on the row count. By default Spark sizes partitions by bytes,
        which for these narrow rows would leave cores idle in the expensive steps after the shuffle.
        """
        if self.gathered or not self.keys or self.census.light_rows is None:
            return self
        n_tasks = estimate_task_count(self.light.sparkSession, self.census.light_rows)
        return replace(
            self, light=self.light.repartition(n_tasks, *self.keys), gathered=True
        )

    def staged(self, *columns: str) -> Groups:
        """Materialize the keys and the given columns for reuse by later steps."""
        unordered = Groups(self.light, self.heavy, self.census, gathered=False)
        return unordered.map(lambda df: materialize(df.select(*self.keys, *columns)))

    def distinct(self, *subset: str) -> Self:
        """Deduplicate each group on the ``subset`` columns."""
        return self.gather().map(lambda df: df.dropDuplicates([*self.keys, *subset]))

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to each row."""
        groups = self.gather()
        window = Window.partitionBy(*self.keys)
        light = groups.light.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
        if self.heavy is None:
            return replace(groups, light=light)
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        totals = materialize(self.heavy.groupBy(*self.keys).agg(*agg_exprs))
        return replace(
            groups, light=light, heavy=join_summary(self.heavy, totals, self.keys)
        )

    def attach(self, lookup: DataFrame) -> Self:
        """Inner-join a lookup table with at most one row per group, dropping unmatched groups."""
        right = self.alike(lookup)
        heavy = (
            None
            if self.heavy is None
            else join_summary(self.heavy, right.heavy, self.keys)
        )
        return replace(
            self, light=_null_safe_join(self.light, right.light, self.keys), heavy=heavy
        )

    def join(self, other: DataFrame, on: Sequence[str]) -> Groups:
        """Inner-join another large table on the group keys plus the ``on`` columns."""
        left = self.gather()
        right = self.alike(other).gather()
        join_keys = [*self.keys, *on]
        light = left.light.join(right.light, join_keys)
        heavy = None
        if left.heavy is not None:
            heavy = _salted_join(left.heavy, right.heavy, join_keys).select(
                light.columns
            )
        return Groups(light, heavy, self.census, left.gathered)


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize per-group row counts, so later skew profiling need not rescan ``df``."""
    return materialize(df.groupBy(*keys).agg(F.count("*").alias(_GROUP_SIZE_COLUMN)))


def join_summary(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Broadcast-join a summary with one row per heavy group or block (only a few per task).

    If ``on`` is empty, the summary must have at most one row and is read as a scalar subquery.
    """
    return _null_safe_join(df, F.broadcast(summary) if on else summary, on)


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows, with a one-based ``rank``.

    Spark applies limits of up to 1,000 rows in each task before the shuffle, so heavy groups
    need no special handling.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def _salted_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner-join, salting keys that are hot on either side to spread their output evenly.

    Each side's rows for a hot key are hashed into salt buckets and replicated across all of the
    other side's buckets.
    """
    spark = left.sparkSession
    sides = {"_left": materialize(left), "_right": materialize(right)}
    rows_per_salt = 4 * math.isqrt(heavy_threshold(spark))
    left_salt_counts, right_salt_counts = (
        df.groupBy(*on).agg(F.ceil(F.count("*") / rows_per_salt).alias(f"{name}_lanes"))
        for name, df in sides.items()
    )
    n_salt_pairs = F.col("_left_lanes") * F.col("_right_lanes")
    hot_keys = (
        left_salt_counts.join(right_salt_counts, on)
        .where(n_salt_pairs > 1)
        .orderBy(n_salt_pairs.desc(), *on)
    )
    hot_keys = F.broadcast(materialize(hot_keys.limit(_MAX_HOT_KEYS)))

    def add_salt(side: str, other_side: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.coalesce(f"{name}_lanes", F.lit(1)) for name in (side, other_side)
        )
        columns = sides[side].columns
        salt = F.pmod(F.xxhash64(*columns), n_salts).alias(side)
        df = sides[side].join(hot_keys, on, "left")
        df = df.select(*columns, salt, explode_range(n_other_salts).alias(other_side))
        return df.repartition(get_parallelism(spark), *on, *sides)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )


def _null_safe_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join with null-safe equality, so null keys form a group as they do in a window."""
    if not on:
        lookup_row = lookup.select(F.struct(*lookup.columns)).scalar()
        matched = df.withColumn("_fact", lookup_row).where(F.col("_fact").isNotNull())
        return matched.select(*df.columns, "_fact.*")
    key_aliases = {key: f"_fact_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash any number of key columns. A collision only makes a light group count as heavy."""
    return F.xxhash64(F.lit(0), *keys)
