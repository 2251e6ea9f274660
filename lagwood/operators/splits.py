"""Chronological train/test splits within each series, to prevent look-ahead leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import BASE_FEATURES, TARGET
from lagwood.functions.numeric import all_finite, is_finite
from lagwood.functions.shaping import matching_column_names
from lagwood.operators.running import group_size, position
from lagwood.operators.sequences import Sequences

TRAIN_FRACTION = 0.8


def number_rows(features: Sequences) -> Sequences:
    """Add each clean row's consecutive ``position`` and its series' row count ``n_rows``."""
    return features.with_running(position=position(), n_rows=group_size())


def split_by_time(
    features: Sequences, train_fraction: float = TRAIN_FRACTION
) -> Sequences:
    """Number the rows and add ``split``: 'train' for a series' earliest rows, then 'test'."""
    in_train = F.col("position") < F.floor(F.col("n_rows") * train_fraction)
    return number_rows(features).with_columns(
        split=F.when(in_train, "train").otherwise("test")
    )


def split_forward_chaining_fold(
    numbered_df: DataFrame, fold: int, n_folds: int
) -> DataFrame:
    """Split numbered rows for the given one-based fold of a forward-chaining validation.

    Each series is divided into ``n_folds + 1`` segments. The fold trains on the first ``fold``
    segments and tests on the next.
    """

    def in_first_segments(n_segments: int) -> Column:
        return F.col("position") < F.floor(n_segments * F.col("n_rows") / (n_folds + 1))

    split = F.when(in_first_segments(fold), "train").otherwise("test")
    return numbered_df.where(in_first_segments(fold + 1)).withColumn("split", split)


def is_train() -> Column:
    """True for train rows."""
    return F.col("split") == "train"


def is_test() -> Column:
    """True for test rows."""
    return F.col("split") == "test"


def is_usable(features: Sequence[str] = BASE_FEATURES) -> Column:
    """True for rows whose features and target are all finite, as the models require."""
    return all_finite([*features, TARGET])


def set_aside(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows that a model cannot use, listing their ``infinite_columns``."""
    infinite_cols = matching_column_names(
        lambda column: ~is_finite(column), [*features, TARGET]
    )
    return df.where(~is_usable(features)).withColumn("infinite_columns", infinite_cols)
