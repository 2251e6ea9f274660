"""Exploratory analysis jobs for the feature table: shape, distributions and signal effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwood.columns import (
    EXTENDED_FEATURES,
    FEATURE_TABLE_COLUMNS,
    SERIES_KEYS,
    TARGET,
)
from lagwood.models.robust import fit_huber_lines
from lagwood.operators import views
from lagwood.operators.correlation import correlation, correlations, slope_significance
from lagwood.operators.distributions import (
    DISTRIBUTION_TOTALS,
    TARGET_BINS,
    binned_density_curve,
    density_curve,
    histogram,
    with_distribution_totals,
)
from lagwood.operators.quantiles import describe_columns_approx
from lagwood.operators.sequences import Sequences
from lagwood.operators.splits import number_rows
from lagwood.sources.feeds import Feeds
from lagwood.sources.outputs import Outputs
from lagwood.workspace import materialize

_FEATURES_AND_TARGET = (*EXTENDED_FEATURES, TARGET)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each series' row count and the correlations between signal and price changes.

    Writes ``shape``, ``head``, ``change_against_target``, ``target_histogram`` and
    ``target_density``.
    """
    numbered = number_rows(_load_features(spark, data_dir).with_staged_blocks())
    with_totals = with_distribution_totals(numbered, TARGET)
    features = with_totals.staged(
        *FEATURE_TABLE_COLUMNS, "position", *DISTRIBUTION_TOTALS
    )
    series_stats_df = features.rows.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        correlation(TARGET, "change_prev").alias("corr_target_change"),
        correlation(TARGET, "pct_change").alias("corr_target_pct"),
        correlation("change_prev", "pct_change").alias("corr_change_pct"),
    )
    report_df = materialize(series_stats_df)
    Outputs.open(spark, output_dir, "exploration_report").tables(
        shape=views.shape(features.select(*FEATURE_TABLE_COLUMNS), counts=report_df),
        head=features.where(F.col("position") < views.HEAD_ROWS).select(
            *FEATURE_TABLE_COLUMNS
        ),
        change_against_target=features.select("row_idx", "change_prev", TARGET),
        target_histogram=histogram(features, TARGET, TARGET_BINS),
        target_density=density_curve(features, TARGET, TARGET_BINS),
    )
    return report_df


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the feature table."""
    return views.shape(_load_features(spark, data_dir).select(*FEATURE_TABLE_COLUMNS))


def feature_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean rows of each series, with the series' row count."""
    return views.head(_load_features(spark, data_dir))


def feature_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature and the target across all series, using approximate quartiles."""
    return describe_columns_approx(
        _load_features(spark, data_dir).rows, _FEATURES_AND_TARGET
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine features and the target for each series."""
    return correlations(
        _load_features(spark, data_dir).rows, _FEATURES_AND_TARGET, SERIES_KEYS
    )


def pooled_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and target correlations with all series pooled, as in the shared model."""
    return correlations(_load_features(spark, data_dir).rows, _FEATURES_AND_TARGET)


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each series' price changes with 80 equal-width bins."""
    return histogram(_load_features(spark, data_dir), TARGET, TARGET_BINS)


def target_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve to overlay on each series' histogram of price changes."""
    return density_curve(_load_features(spark, data_dir), TARGET, TARGET_BINS)


def target_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curve of price changes pooled across all series."""
    return binned_density_curve(_load_features(spark, data_dir).rows, TARGET)


def series_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' gap-filled signal and its price for plotting on a shared time axis."""
    return views.overlay(_load_features(spark, data_dir).rows)


def feature_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of the nine features with the target for scatter plots."""
    return views.against_target(_load_features(spark, data_dir).rows)


def feature_target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each feature against the target with 50 by 50 bins."""
    return views.scatter_grid(_load_features(spark, data_dir).rows)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically downsample each series' signal and price changes for plotting."""
    sample_df = views.even_sample(_load_features(spark, data_dir))
    return sample_df.select(
        *SERIES_KEYS, "sample_no", "n_rows", "row_idx", "change_prev", TARGET
    )


def signal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price change on the lagged signal change per series, with slope significance."""
    return slope_significance(
        _load_features(spark, data_dir).rows, "change_prev", TARGET, SERIES_KEYS
    )


def robust_signal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the signal effect with Huber regression to limit the influence of outliers."""
    return fit_huber_lines(_load_features(spark, data_dir), "change_prev", TARGET)


def _load_features(spark: SparkSession, data_dir: str) -> Sequences:
    return Feeds.read(spark, data_dir).features()
