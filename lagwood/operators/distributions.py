"""Histograms and kernel density estimates for distribution charts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.functions.numeric import is_finite
from lagwood.functions.shaping import explode_range
from lagwood.operators.groups import Groups, join_summary
from lagwood.workspace import materialize

RESIDUAL_BINS = 50
TARGET_BINS = 80
CURVE_POINTS = 200
DISTRIBUTION_TOTALS = ("n", "least", "greatest", "deviation")

# Ten bandwidths away a Gaussian kernel is 2e-22 of its peak, far below double precision.
_KERNEL_CUTOFF = 10.0
# Binning values at 1/64 of a bandwidth changes the curve by under 0.2% of its peak.
_CELLS_PER_BANDWIDTH = 64
_CURVE_STAT_COLUMNS = ("n", "least", "greatest", "bandwidth")


def bin_range(min_value: Column, max_value: Column) -> Column:
    """Return ``struct(start, span)`` of the bins; a constant gets a unit span centred on it."""
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    start = min_value - margin
    return F.struct(start.alias("start"), (max_value + margin - start).alias("span"))


def bin_index(x: Column, axis: Column, n_bins: int) -> Column:
    """Return the equal-width bin of ``x`` in a :func:`bin_range`; the last bin is right-closed."""
    fraction = F.coalesce(F.try_divide(x - axis["start"], axis["span"]), F.lit(0.5))
    return F.least(F.lit(n_bins - 1), F.floor(fraction * n_bins)).cast("int")


def with_distribution_totals(groups: Groups, column: str) -> Groups:
    """Add the group statistics that histograms and density curves need, saving a shuffle each."""
    return groups.with_totals(**_curve_totals(F.when(is_finite(column), F.col(column))))


def histogram(groups: Groups, column: str, n_bins: int) -> DataFrame:
    """Count each group's finite values in equal-width bins.

    Returns ``bin, lo, hi, n`` for every bin, including empty ones.
    """
    keys, axis = groups.keys, F.col("axis")
    with_bounds = _filter_finite_with_totals(
        groups, column, least=F.min(column), greatest=F.max(column)
    )
    binned = with_bounds.rows.withColumn(
        "axis", bin_range(F.col("least"), F.col("greatest"))
    ).select(*keys, "axis.*", bin_index(F.col(column), axis, n_bins).alias("bin"))
    counts = _sum_per_slot(binned, [*keys, "start", "span"], "bin", n_bins, F.lit(1))

    def bin_edge(index: Column) -> Column:
        return F.col("start") + index * F.col("span") / n_bins

    return counts.select(
        *keys,
        "bin",
        bin_edge(F.col("bin")).alias("lo"),
        bin_edge(F.col("bin") + 1).alias("hi"),
        F.col("total").alias("n"),
    )


def density_curve(groups: Groups, column: str, n_bins: int) -> DataFrame:
    """Return each group's Gaussian kernel density over its value range, using Scott's bandwidth.

    ``scaled`` is the density scaled to overlay a histogram with ``n_bins`` bins. Groups whose
    finite values are all equal are omitted.
    """
    values = _filter_finite_with_totals(groups, column, **_curve_totals(column)).rows
    curve = _kernel_sums(_with_bandwidth(values), groups.keys, F.col(column), F.lit(1))
    scaled = (
        F.col("density") * F.col("n") * (F.col("greatest") - F.col("least")) / n_bins
    )
    return curve.select(
        *groups.keys, "grid_idx", "x", "bandwidth", "density", scaled.alias("scaled")
    )


def binned_density_curve(df: DataFrame, column: str) -> DataFrame:
    """Approximate one density curve for a whole table by pre-aggregating into narrow bins.

    Kernels are evaluated once per bin, at the mean of its values, instead of once per row.
    """
    values = materialize(df.select(column).where(is_finite(column)))
    stats = values.agg(
        *(expr.alias(name) for name, expr in _curve_totals(column).items())
    )
    with_stats = join_summary(values, materialize(_with_bandwidth(stats)), on=())
    bin_idx = F.floor(
        (F.col(column) - F.col("least")) / F.col("bandwidth") * _CELLS_PER_BANDWIDTH
    )
    binned = with_stats.groupBy(*_CURVE_STAT_COLUMNS, bin_idx).agg(
        F.avg(column).alias("centre"), F.count("*").alias("weight")
    )
    curve = _kernel_sums(binned, (), F.col("centre"), F.col("weight"))
    return curve.select("grid_idx", "n", "x", "bandwidth", "density")


def _filter_finite_with_totals(
    groups: Groups, column: str, **aggregates: Column
) -> Groups:
    finite = groups.where(is_finite(column))
    has_totals = set(DISTRIBUTION_TOTALS) <= set(groups.columns)
    return finite if has_totals else finite.with_totals(**aggregates)


def _curve_totals(column: Column | str) -> dict[str, Column]:
    return {
        "n": F.count(column),
        "least": F.min(column),
        "greatest": F.max(column),
        "deviation": F.stddev_samp(column),
    }


def _with_bandwidth(stats: DataFrame) -> DataFrame:
    non_constant = stats.where(
        (F.col("least") < F.col("greatest")) & (F.col("deviation") > 0)
    )
    return non_constant.withColumn("bandwidth", F.col("deviation") * F.pow("n", -0.2))


def _kernel_sums(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Sum the weighted kernels at each grid point, truncating each kernel at the cutoff."""
    last_idx = CURVE_POINTS - 1
    min_value = F.col("least")
    bandwidth = F.col("bandwidth")
    span = F.col("greatest") - min_value
    x = min_value + F.col("grid_idx") * span / last_idx

    grid_pos = (value - min_value) / span * last_idx
    radius = _KERNEL_CUTOFF * bandwidth / span * last_idx
    grid_indices = F.sequence(
        F.greatest(F.floor(grid_pos - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(grid_pos + radius), F.lit(last_idx)).cast("int"),
    )
    distances = df.withColumn("grid_idx", F.explode(grid_indices)).withColumn(
        "z", (x - value) / bandwidth
    )
    kernel = weight * F.exp(F.col("z") * F.col("z") * -0.5)
    sums = _sum_per_slot(
        distances, [*keys, *_CURVE_STAT_COLUMNS], "grid_idx", CURVE_POINTS, kernel
    )
    density = F.col("total") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    return sums.withColumns({"x": x, "density": density})


def _sum_per_slot(
    df: DataFrame, keys: Sequence[str], slot: str, n_slots: int, amount: Column
) -> DataFrame:
    """Sum ``amount`` into ``total`` per group and slot, filling empty slots with zero."""
    sums = df.groupBy(*keys, slot).agg(F.sum(amount).alias("total"))
    by_slot = F.map_from_entries(F.collect_list(F.struct(slot, "total")))
    return (
        sums.groupBy(*keys)
        .agg(by_slot.alias("by_slot"))
        .withColumn(slot, explode_range(n_slots))
        .select(
            *keys,
            slot,
            F.coalesce(F.try_element_at("by_slot", slot), F.lit(0)).alias("total"),
        )
    )
