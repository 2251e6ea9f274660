"""Regression metrics over the columns ``actual`` and ``predicted``, and naive baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import TARGET
from lagwood.functions.numeric import difference, is_finite
from lagwood.operators.running import previous
from lagwood.operators.sequences import Sequences
from lagwood.operators.splits import is_test, is_train


def residual() -> Column:
    """Return actual minus predicted."""
    return difference(F.col("actual"), F.col("predicted"))


def regression_metrics(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``n``, ``mean_residual``, ``actual_variance``, ``mse``, ``rmse`` and ``r2``.

    R squared is undefined for a single row. For constant actuals it is 1 if the fit is perfect
    and 0 otherwise. This is a single aggregation, so it also supports streaming DataFrames.
    """
    agg_df = predictions.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(residual()).alias("mean_residual"),
        exact_variance("actual").alias("actual_variance"),
        F.avg(residual() * residual()).alias("mse"),
    )
    mse = F.col("mse")
    variance = F.col("actual_variance")
    r2 = F.when(variance > 0, 1 - mse / variance).when(mse == 0, 1.0).otherwise(0.0)
    return agg_df.withColumns({"rmse": F.sqrt(mse), "r2": F.when(F.col("n") > 1, r2)})


def exact_variance(x: Column | str) -> Column:
    """Compute the population variance, returning exactly zero when all values are equal.

    Merging partial aggregates can leave a constant column with a tiny positive variance.
    """
    return F.when(F.min(x) == F.max(x), 0.0).otherwise(F.var_pop(x))


def exact_mean(x: Column | str) -> Column:
    """Compute the mean, avoiding floating-point error when all values are equal."""
    return F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x))


def naive_predictions(split: Sequences) -> DataFrame:
    """Predict each test row with every ``baseline``: zero, train mean and previous change."""
    train_target = F.when(is_train(), F.col(TARGET))
    history = (
        split.where(is_finite(TARGET))
        .with_running(previous=previous(F.col(TARGET)))
        .with_totals(
            mean=F.avg(train_target),
            least=F.min(train_target),
            greatest=F.max(train_target),
        )
    )
    # Clamp to [min, max] so floating-point error cannot shift the mean of a constant series.
    train_mean = F.greatest("least", F.least("mean", "greatest"))
    baselines_df = history.where(is_test()).select(
        F.col(TARGET).alias("actual"),
        F.lit(0.0).alias("zero"),
        train_mean.alias("train_mean"),
        "previous",
    )
    long_df = baselines_df.unpivot(
        [*split.keys, "actual"], None, "baseline", "predicted"
    )
    return long_df.where(F.col("predicted").isNotNull())
