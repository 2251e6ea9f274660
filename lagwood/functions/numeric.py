"""Numeric expressions that represent missing values as null and treat infinities as valid."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def is_finite(x: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(x) < math.inf


def all_finite(columns: Iterable[Column | str]) -> Column:
    """Return true when every column is finite."""
    return reduce(operator.and_, map(is_finite, columns))


def nan_to_null(x: Column | str) -> Column:
    """Replace NaN with null so that window and aggregate functions skip it."""
    return F.nanvl(x, F.lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal number. Return null for other text, such as ``inf`` or ``1.5f``."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def difference(current: Column, previous: Column) -> Column:
    """Return ``current - previous``, or null if the result is undefined."""
    return nan_to_null(current - previous)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the relative change as a fraction; a change from zero is infinite."""
    change_from_zero = F.signum(current) * math.inf
    return nan_to_null(
        F.when(previous == 0, change_from_zero).otherwise(current / previous - 1)
    )


def row_mean(values: Sequence[Column]) -> Column:
    """Return the mean across columns, or null unless all are finite."""
    return F.when(all_finite(values), reduce(operator.add, values) / len(values))


def row_stddev(values: Sequence[Column]) -> Column:
    """Return the sample standard deviation across columns, or null unless all are finite.

    It is computed from pairwise differences, so equal values give exactly zero and a
    large common offset causes no loss of precision.
    """
    diffs = [a - b for index, a in enumerate(values) for b in values[:index]]
    sum_of_squares = reduce(operator.add, (diff * diff for diff in diffs))
    return F.when(all_finite(values), F.sqrt(sum_of_squares / (2 * len(diffs))))


def signed_log(y: Column | str) -> Column:
    """Compress heavy tails symmetrically: ``sign(y) * ln(1 + |y|)``."""
    return F.signum(y) * F.log1p(F.abs(y))


def signed_log_inverse(m: Column | str) -> Column:
    """Invert :func:`signed_log`."""
    return F.signum(m) * F.expm1(F.abs(m))


def round_half_even(x: Column, decimals: int = 4) -> Column:
    """Round half to even by scaling, applying ``rint`` and unscaling in binary floating point."""
    factor = 10.0**decimals
    return F.rint(x * factor) / factor
