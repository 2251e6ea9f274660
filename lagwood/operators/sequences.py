"""Exact window functions over ordered groups of any size.

Light groups use a standard window. Heavy groups are range-partitioned into blocks of similar
size. Each block is windowed independently, and cross-block state (a row offset, the last non-null
value, the last few rows) comes from a summary with one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lagwood.operators.groups import Groups, heavy_threshold, join_summary, top_rows
from lagwood.operators.running import BlockWindowFunction, first_non_null, last_non_null
from lagwood.session import get_parallelism
from lagwood.workspace import materialize

_BLOCK = "_block"
_ROW_NO = "_row_no"
_BLOCKS_PER_TASK = 2
_MAX_BLOCK_ROWS = 2_000_000
# A block is skewed if its input or join output rows exceed this multiple of the average.
_MAX_SKEW_FACTOR = 2


@dataclass(frozen=True)
class Sequences(Groups):
    """Groups whose rows are ordered by the columns ``order``, ascending with nulls first.

    ``blocks_gathered`` indicates that each block's rows are already co-located in one partition.
    """

    order: tuple[str, ...]
    blocks_gathered: bool = False

    @staticmethod
    def ordered(groups: Groups, *order: str) -> Sequences:
        """Order each group by columns that are unique within it."""
        if groups.heavy is None:
            return _build_sequences(groups, None, order)
        return _build_sequences(
            groups, _assign_blocks(groups, groups.heavy, order), order
        )

    @staticmethod
    def matched(
        groups: Groups,
        other: DataFrame,
        on: str,
        ids: tuple[str, str],
        prepare: Callable[[Sequences], Sequences] = lambda ordered: ordered,
    ) -> Sequences:
        """Order by ``on`` and the first ID, ``prepare``, and join ``other`` on the keys and ``on``.

        The joined rows are ordered by ``on`` and both IDs. Both sides are co-partitioned, so the
        join and the surrounding windows share one shuffle. If a single value of ``on`` skews a
        block, falls back to also partitioning by the IDs, before and after the join.
        """
        blocks = (
            None if groups.heavy is None else _assign_aligned_blocks(groups, other, on)
        )
        if blocks is None:
            joined = prepare(Sequences.ordered(groups, on, ids[0])).join(other, [on])
            return Sequences.ordered(joined, on, *ids)

        left = prepare(
            _build_sequences(groups, blocks[0], (on, ids[0]))
        )._gather_blocks()
        right_light = groups.alike(other).gather().light
        right_heavy = blocks[1].repartitionById(_block_count(groups), _BLOCK)
        return replace(
            left,
            light=left.light.join(right_light, [*left.keys, on]),
            heavy=left.heavy.join(right_heavy, [*left._block_keys, on]),
            order=(on, *ids),
        )

    def with_staged_blocks(self) -> Sequences:
        """Materialize the blocks so that later summaries do not recompute their lineage."""
        if self.heavy is None:
            return self
        return replace(self, heavy=materialize(self.heavy), blocks_gathered=False)

    def with_running(self, **functions: BlockWindowFunction) -> Sequences:
        """Add a column for each window function, evaluated over the ordered group."""

        def apply_window(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: f.within(window) for name, f in functions.items()}
            )

        light = apply_window(self.light, self._window(*self.keys))
        if self.heavy is None:
            return replace(self, light=light)

        carry_funcs = {f"_carry_{name}": f for name, f in functions.items()}
        summaries = self.heavy.groupBy(*self._block_keys).agg(
            *(
                f.summary(F.struct(*self.order)).alias(carry)
                for carry, f in carry_funcs.items()
            )
        )
        carry_df = summaries.withColumns(
            {carry: f.across(carry, self._blocks) for carry, f in carry_funcs.items()}
        )
        merge_exprs = {
            name: f.merge(F.col(name), F.col(f"_carry_{name}"), F.col(_ROW_NO))
            for name, f in functions.items()
        }
        return replace(
            self._by_blocks(apply_window, carry_df, merge_exprs), light=light
        )

    def with_filled_lags(
        self, input_col: str, names: Sequence[str], backfill: bool
    ) -> Sequences:
        """Add the forward-filled ``input_col`` and its successive lags as the columns ``names``.

        With ``backfill``, leading nulls are filled with the group's first non-null value.
        """
        filled_col, *lag_cols = names

        def apply_window(
            df: DataFrame, window: WindowSpec, default: Column | None = None
        ) -> DataFrame:
            filled = last_non_null(F.col(input_col)).within(window)
            lags = {
                name: F.lag(filled_col, k).over(window)
                for k, name in enumerate(lag_cols, start=1)
            }
            return df.withColumn(
                filled_col, F.coalesce(filled, F.lit(default))
            ).withColumns(lags)

        group_window = self._window(*self.keys)
        backfill_value = (
            first_non_null(F.col(input_col)).within(group_window)
            if backfill
            else F.lit(None)
        )
        light = apply_window(self.light, group_window, backfill_value)
        if self.heavy is None:
            return replace(self, light=light)

        # Carry over the previous block's trailing values, latest first. The latest value also
        # fills the current block's leading nulls.
        prev_tail = F.lag("_tail").over(self._blocks)
        boundary_df = self._deciding_rows(input_col, len(lag_cols)).withColumn(
            "_gap", backfill_value
        )
        carry_df = (
            apply_window(boundary_df, group_window, F.col("_gap"))
            .groupBy(*self._block_keys, "_gap")
            .agg(F.max_by(F.array(*names[:-1]), F.struct(*self.order)).alias("_tail"))
            .withColumns({"_tail": prev_tail, "_gap": F.coalesce(prev_tail[0], "_gap")})
        )
        row_no = F.col(_ROW_NO)
        merge_exprs = {
            name: F.when(row_no > k, F.coalesce(name, "_gap")).otherwise(
                F.col("_tail")[k - row_no]
            )
            for k, name in enumerate(names)
        }
        return replace(
            self._by_blocks(apply_window, carry_df, merge_exprs), light=light
        )

    def _deciding_rows(self, input_col: str, n_lags: int) -> DataFrame:
        """Return the rows needed to compute the last ``n_lags`` filled values of each block.

        These are the block's last non-null and last null rows, and the group's first non-null row.
        """
        columns = dict.fromkeys([*self._block_keys, *self.order, input_col])
        df = self.heavy.select(*columns, F.isnull(input_col).alias("_missing"))
        last_df = top_rows(
            df, [*self._block_keys, "_missing"], [*map(F.desc, self.order)], n_lags
        )
        first_df = top_rows(df.where(~F.col("_missing")), self.keys, self.order, 1)
        return last_df.union(first_df).select(*columns).distinct()

    def _by_blocks(
        self,
        apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
        carry_df: DataFrame,
        merge_exprs: dict[str, Column],
    ) -> Sequences:
        """Apply the window to each block, then merge in the cross-block state from ``carry_df``."""
        blocks = self._gather_blocks()
        window = self._window(*self._block_keys)
        partial_df = apply_window(
            blocks.heavy.withColumn(_ROW_NO, F.row_number().over(window)), window
        )
        joined_df = join_summary(partial_df, materialize(carry_df), self._block_keys)
        merged_df = (
            joined_df.withColumns(merge_exprs).select(partial_df.columns).drop(_ROW_NO)
        )
        return replace(blocks, heavy=merged_df)

    def _gather_blocks(self) -> Sequences:
        if self.blocks_gathered:
            return self
        repartitioned_df = self.heavy.repartitionById(_block_count(self), _BLOCK)
        return replace(self, heavy=repartitioned_df, blocks_gathered=True)

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _block_keys(self) -> tuple[str, ...]:
        return (*self.keys, _BLOCK)

    @property
    def _blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)


def _build_sequences(
    groups: Groups, blocks: DataFrame | None, order: tuple[str, ...]
) -> Sequences:
    groups = groups.gather()
    return Sequences(groups.light, blocks, groups.census, groups.gathered, order)


def _block_count(groups: Groups) -> int:
    """Size blocks at a quarter of the heavy threshold, or larger once parallelism is saturated."""
    spark = groups.light.sparkSession
    n_rows = groups.census.heavy_rows
    n_blocks = math.ceil(4 * n_rows / heavy_threshold(spark))
    return max(
        min(n_blocks, _BLOCKS_PER_TASK * get_parallelism(spark)),
        n_rows // _MAX_BLOCK_ROWS,
    )


def _assign_blocks(
    groups: Groups, df: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add each row's block ID.

    The result is materialized because range partitioning samples its bounds, and the summaries
    must describe the same blocks that later steps read. It is written presorted, which makes
    downstream sorts cheap.
    """
    partitioned_df = df.repartitionByRange(
        _block_count(groups), *groups.keys, *sort_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(*groups.keys, *sort_cols)
    return materialize(sorted_df.withColumn(_BLOCK, F.spark_partition_id()))


def _assign_aligned_blocks(
    groups: Groups, other: DataFrame, on: str
) -> list[DataFrame] | None:
    """Co-partition both tables' heavy rows by the keys and ``on``; return None if skewed."""
    sides = [groups.heavy, groups.alike(other).heavy]
    left, right = (
        side.withColumn("_side", F.lit(index)) for index, side in enumerate(sides)
    )
    heavy = left.unionByName(right, allowMissingColumns=True)
    # Range partitioning scans its input twice, and these rows are filtered from the full tables.
    # Materializing them is cheaper than a second full scan if they are under a third of all rows.
    if 2 * groups.census.heavy_rows < groups.census.light_rows:
        heavy = materialize(heavy)
    blocks_df = _assign_blocks(groups, heavy, [on])
    n_rows, n_right = F.count("*"), F.sum("_side")
    load = F.greatest(n_rows, (n_rows - n_right) * n_right).alias("load")
    block_loads = (
        blocks_df.groupBy(_BLOCK, *groups.keys, on)
        .agg(load)
        .groupBy(_BLOCK)
        .sum("load")
    )
    is_skewed = F.max("sum(load)") > _MAX_SKEW_FACTOR * F.sum(
        "sum(load)"
    ) / _block_count(groups)
    if block_loads.agg(is_skewed).first()[0]:
        return None
    return [
        blocks_df.where(F.col("_side") == index).select(*side.columns, _BLOCK)
        for index, side in enumerate(sides)
    ]
