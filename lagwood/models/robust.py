"""Univariate Huber regression, fitted for all series in parallel.

Each pass joins the rows to their series' candidate fits and aggregates the loss, gradient and
Hessian. Candidates range from the iteratively reweighted least squares (IRLS) step, which always
reduces the loss, to the Newton step, which converges once the outliers are identified. Converged
series are excluded from later passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.functions.numeric import all_finite
from lagwood.operators.correlation import fit_lines
from lagwood.operators.groups import Groups
from lagwood.workspace import materialize

# Huber's constant, in standard deviations: 95% as efficient as least squares on normal errors.
HUBER_CONSTANT = 1.345

# Weight of the outliers' IRLS Hessian term in each candidate step; the last is the Newton step.
_DAMPING_FACTORS = (1.0, 0.1, 0.005, 1e-7)
_TOLERANCE = 1e-9
_MAX_PASSES = 200


def fit_huber_lines(series: Groups, x: str, y: str) -> DataFrame:
    """Return ``n, delta, slope, intercept, loss`` for each series with non-constant x and y.

    The loss is quadratic for errors up to ``delta`` and linear beyond it. A series needs at least
    three finite rows.
    """
    keys = series.keys
    points = series.where(all_finite([x, y])).staged(x, y)
    n = F.col("n")
    active_df = materialize(
        fit_lines(points.rows, x, y, keys)
        .where((n >= 3) & F.col("r").isNotNull())
        .select(
            *keys,
            "n",
            "mean_x",
            (HUBER_CONSTANT * F.sqrt(F.col("variance_y") * n / (n - 1))).alias("delta"),
            F.array(_line_struct(F.col("mean_y"), F.col("slope"))).alias("trials"),
        )
    )
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        updated_df = materialize(
            _propose_candidates(
                _select_best_candidates(points.attach(active_df).rows, keys, x, y)
            )
        )
        converged_dfs.append(updated_df.where("settled"))
        active_df = updated_df.where(~F.col("settled")).select(active_df.columns)
        if active_df.isEmpty():
            intercept = F.col("level") - F.col("slope") * F.col("mean_x")
            fits_df = reduce(DataFrame.unionByName, converged_dfs)
            return fits_df.select(
                *keys, "n", "delta", "slope", intercept.alias("intercept"), "loss"
            )
    raise RuntimeError(f"Some Huber lines did not settle in {_MAX_PASSES} passes.")


def _line_struct(level: Column, slope: Column) -> Column:
    """Represent a line by its slope and value at the mean of x, to keep steps well conditioned."""
    return F.struct(level.alias("level"), slope.alias("slope"))


def _select_best_candidates(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return the lowest-loss candidate for each series, with its derivatives."""
    centred_x = F.col("u")
    error = F.col("error")
    delta = F.col("delta")
    is_inlier = F.abs(error) <= delta
    clipped_error = F.greatest(-delta, F.least(delta, error))
    inlier_weight = is_inlier.cast("double")
    outlier_weight = F.when(is_inlier, 0.0).otherwise(delta / F.abs(error))
    powers = (F.lit(1.0), centred_x, centred_x * centred_x)
    terms = {
        "loss": clipped_error * (error - clipped_error / 2),
        "pull_0": clipped_error,
        "pull_1": clipped_error * centred_x,
        **{f"inliers_{k}": inlier_weight * power for k, power in enumerate(powers)},
        **{f"outliers_{k}": outlier_weight * power for k, power in enumerate(powers)},
    }
    group_cols = [*keys, "n", "mean_x", "delta"]
    return (
        df.select(
            *group_cols, y, (F.col(x) - F.col("mean_x")).alias("u"), F.inline("trials")
        )
        .withColumn("error", F.col(y) - F.col("level") - F.col("slope") * centred_x)
        .groupBy(*group_cols, "level", "slope")
        .agg(*(F.avg(term).alias(name) for name, term in terms.items()))
        .groupBy(*group_cols)
        .agg(F.min(F.struct(*terms, "level", "slope")).alias("best"))
        .select(*group_cols, "best.*")
    )


def _propose_candidates(best_df: DataFrame) -> DataFrame:
    """Propose the next candidates, and set ``settled`` where the Newton decrement is negligible."""
    neg_grad_0 = F.col("pull_0")
    neg_grad_1 = F.col("pull_1")

    def solve_step(damping: float) -> tuple[Column, Column]:
        a, b, c = (
            F.col(f"inliers_{k}") + damping * F.col(f"outliers_{k}") for k in range(3)
        )
        determinant = a * c - b * b
        return (c * neg_grad_0 - b * neg_grad_1) / determinant, (
            a * neg_grad_1 - b * neg_grad_0
        ) / determinant

    steps = [solve_step(damping) for damping in _DAMPING_FACTORS]
    squared_decrement = neg_grad_0 * steps[-1][0] + neg_grad_1 * steps[-1][1]
    abs_tolerance = F.pow(1e-12 * (F.col("delta") + F.abs("level")), 2)
    candidates = F.array(
        *(
            _line_struct(F.col("level") + d_level, F.col("slope") + d_slope)
            for d_level, d_slope in steps
        )
    )
    return best_df.withColumns(
        {
            "trials": candidates,
            "settled": squared_decrement <= _TOLERANCE * F.col("loss") + abs_tolerance,
        }
    )
