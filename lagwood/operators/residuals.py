"""Residual diagnostics for test predictions with the columns ``actual`` and ``predicted``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwood.columns import OUTCOME_COLUMNS
from lagwood.functions.numeric import all_finite
from lagwood.operators.groups import Groups, top_rows
from lagwood.operators.metrics import residual
from lagwood.operators.quantiles import rank_values

ROW_KEYS = ("row_idx",)

_OUTLIER_Z_SCORE = 3


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Keep the rows whose actual and predicted values are finite, and add their ``residual``."""
    return predictions.where(all_finite(["actual", "predicted"])).withColumn(
        "residual", residual()
    )


def order_by_actual(runs: Groups, row_keys: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Rank each run's rows by actual value, keeping actuals and predictions paired."""
    ranked_df = rank_values(runs, "actual", row_keys)
    return ranked_df.select(*runs.keys, "position", *row_keys, *OUTCOME_COLUMNS)


def summarise_residuals_by_band(
    runs: Groups, n_bands: int = 10, row_keys: Sequence[str] = ROW_KEYS
) -> DataFrame:
    """Summarise residuals in equal-frequency bins of the prediction, numbered from the lowest."""
    band = F.expr(f"({n_bands} * position) div n").cast("int")
    return (
        rank_values(runs, "predicted", row_keys)
        .groupBy(*runs.keys, band.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("predicted").alias("min_predicted"),
            F.max("predicted").alias("max_predicted"),
            F.avg("residual").alias("mean_residual"),
            F.stddev_samp("residual").alias("std_residual"),
        )
    )


def tail_statistics(runs: Groups) -> DataFrame:
    """Return skewness, excess kurtosis and the count of residuals beyond 3 standard deviations.

    They are null for runs with fewer than three rows or with all residuals equal.
    """
    stats_df = runs.with_totals(
        mean=F.avg("residual"), deviation=F.stddev_samp("residual")
    ).rows
    centred = F.col("residual") - F.col("mean")
    squared = centred * centred
    m2 = F.avg(squared)
    m3 = F.avg(squared * centred)
    m4 = F.avg(squared * squared)
    n_outliers = F.count_if(F.abs(centred) > _OUTLIER_Z_SCORE * F.col("deviation"))
    is_defined = (F.count("*") >= 3) & (F.min("residual") < F.max("residual"))
    return stats_df.groupBy(*runs.keys).agg(
        F.count("*").alias("n"),
        F.when(is_defined, F.try_divide(m3, F.pow(m2, 1.5))).alias("skewness"),
        F.when(is_defined, F.try_divide(m4, m2 * m2) - 3).alias("excess_kurtosis"),
        F.when(is_defined, n_outliers).alias("n_outliers"),
    )


def worst_predictions(
    residuals: DataFrame, keys: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return each run's ``top_n`` rows by absolute residual, with their ``rank``."""
    return top_rows(residuals, keys, [F.abs("residual").desc(), *ROW_KEYS], top_n)
