"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often downstream filters reference it.

    Catalyst's predicate pushdown inlines a projected expression at every reference. It never
    pushes a filter into a generator, and this generator emits exactly one row.
    """
    return F.explode(F.array(expr))


def matching_column_names(
    predicate: Callable[[Column], Column], columns: Iterable[str]
) -> Column:
    """Return the names of the columns that satisfy ``predicate`` in each row, in the given order."""
    return F.array_compact(
        F.array(*(F.when(predicate(F.col(name)), name) for name in columns))
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Return a literal array of finite doubles, sent to the JVM in a single call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def explode_range(count: Column | int) -> Column:
    """Emit one row for each index in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))
