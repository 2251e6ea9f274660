"""Window functions decomposed so that large groups can be evaluated block by block."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function split into four steps. A single-block group needs only ``within``."""

    within: Callable[[WindowSpec], Column]
    """Compute the block-local value, given the ordered window over the block's rows."""

    summary: Callable[[Column], Column]
    """Aggregate a block into one summary value, given the rows' sort key."""

    across: Callable[[str, WindowSpec], Column]
    """Compute the carry from other blocks, given the summary column and ordered block window."""

    merge: Callable[[Column, Column, Column], Column]
    """Compute the final value from ``within``, ``across`` and the row number in the block."""


def position() -> BlockWindowFunction:
    """Return the row's zero-based position in its group."""
    return BlockWindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint") - 1,
        summary=lambda _: F.count("*"),
        across=lambda name, window: F.sum(name).over(_cumulative_frame(window))
        - F.col(name),
        merge=lambda inside, offset, _: inside + offset,
    )


def group_size() -> BlockWindowFunction:
    """Return the number of rows in the group."""
    return BlockWindowFunction(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        across=lambda name, window: F.sum(name).over(_unbounded_frame(window)),
        merge=_merge_carry_only,
    )


def previous(value: Column) -> BlockWindowFunction:
    """Return the previous row's value, even if it is null."""
    return BlockWindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda name, window: F.lag(name).over(window),
        merge=lambda inside, carry, row_no: F.when(row_no > 1, inside).otherwise(carry),
    )


def last_non_null(value: Column) -> BlockWindowFunction:
    """Return the last non-null value at or before the current row."""
    return BlockWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=_merge_coalesce,
    )


def first_non_null(value: Column) -> BlockWindowFunction:
    """Return the first non-null value in the group."""
    return BlockWindowFunction(
        within=lambda window: F.first(value, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda name, window: F.first(name, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        merge=_merge_carry_only,
    )


def running_max(value: Column) -> BlockWindowFunction:
    """Return the cumulative maximum up to and including the current row."""
    return BlockWindowFunction(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        across=lambda name, window: F.max(name).over(_preceding_frame(window)),
        merge=lambda inside, carry, _: F.greatest(inside, carry),
    )


def next_non_null(name: str) -> BlockWindowFunction:
    """Return the named column's first non-null value at or after the current row."""
    value = F.col(name)
    return BlockWindowFunction(
        within=lambda window: F.coalesce(value, _next_non_null_over(name, window)),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        across=_next_non_null_over,
        merge=_merge_coalesce,
    )


def _merge_carry_only(inside: Column, carry: Column, row_no: Column) -> Column:
    return carry


def _merge_coalesce(inside: Column, carry: Column, row_no: Column) -> Column:
    return F.coalesce(inside, carry)


def _next_non_null_over(name: str, window: WindowSpec) -> Column:
    """Find the next non-null value in linear time; an unbounded following frame is quadratic."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
