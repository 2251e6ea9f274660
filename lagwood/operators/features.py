"""Build lag, change and rolling features and their target from signal readings and price quotes.

Readings have the columns ``reading_id``, ``ts`` and ``data_value``; quotes have ``quote_id``,
``ts`` and ``price``. Both also have the series key columns. The ids break timestamp ties.
Extra columns are passed through; those named in ``EXTRAS_COLUMN_BY_FEED`` must be non-null.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwood.columns import (
    BASE_FEATURES,
    EXTRAS_COLUMN_BY_FEED,
    LAG_COLUMNS,
    MEASURE_COLUMNS,
    SERIES_KEYS,
)
from lagwood.functions.numeric import (
    all_finite,
    row_stddev,
    difference,
    row_mean,
    nan_to_null,
    percent_change,
)
from lagwood.functions.shaping import matching_column_names
from lagwood.operators.feeds import dated
from lagwood.operators.groups import Groups, top_rows
from lagwood.operators.running import (
    first_non_null,
    group_size,
    last_non_null,
    next_non_null,
    position,
    previous,
)
from lagwood.operators.sequences import Sequences


def clean_signal(readings: Groups) -> Groups:
    """Drop readings without a timestamp and convert NaN to null."""
    return readings.map(dated).with_columns(data_value=nan_to_null("data_value"))


def order_signal(
    readings: Groups, tiebreak: Sequence[str] = ("reading_id",)
) -> Sequences:
    """Clean the readings and order each series by timestamp."""
    return Sequences.ordered(clean_signal(readings), "ts", *tiebreak)


def fill_with_source(signal: Sequences) -> Sequences:
    """Forward-fill, then backfill, and record the ``source`` of each row's ``value``."""
    fill_candidates = signal.with_running(
        forward_value=last_non_null(F.col("data_value")),
        backward_value=next_non_null("data_value"),
    )
    filled = fill_candidates.with_columns(
        value=F.coalesce("forward_value", "backward_value")
    )
    return filled.with_columns(source=_fill_source())


def find_gaps(signal: Sequences) -> DataFrame:
    """Return one row per run of consecutive null readings, with its fill value."""
    reading = F.col("data_value")
    annotated = signal.with_running(
        follows=last_non_null(F.when(reading.isNotNull(), F.col("reading_id"))),
        forward_value=last_non_null(reading),
        first_value=first_non_null(reading),
    )
    return (
        annotated.rows.where(reading.isNull())
        .withColumn("value", F.coalesce("forward_value", "first_value"))
        .groupBy(*signal.keys, "follows", _fill_source().alias("source"))
        .agg(
            F.min(F.struct("ts", "reading_id"))["reading_id"].alias("first_reading_id"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_rows"),
            F.first("value").alias("fill_value"),
        )
        .select(
            "first_reading_id",
            *signal.keys,
            "start_ts",
            "end_ts",
            "n_rows",
            "source",
            "fill_value",
        )
    )


def lag_signal(signal: Sequences) -> Sequences:
    """Add the filled ``value`` and its five lags, measured in rows rather than days.

    Gaps are forward-filled. A leading gap is backfilled from the first non-null reading, which
    introduces look-ahead bias.
    """
    return signal.with_filled_lags("data_value", ["value", *LAG_COLUMNS], backfill=True)


def derived_features() -> dict[str, Column]:
    """Return expressions for the features derived from a row's ``value`` and lags.

    Only ``pct_change`` uses the current row's value.
    """
    lags = [F.col(name) for name in LAG_COLUMNS]
    return {
        "change_prev": difference(lags[0], lags[1]),
        "pct_change": percent_change(F.col("value"), lags[0]),
        "rolling_mean": row_mean(lags),
        "rolling_std": row_stddev(lags),
    }


def signal_features(signal: Sequences) -> Sequences:
    """Add the filled value and all nine features to every reading."""
    return lag_signal(signal).with_columns(**derived_features())


def join_prices(
    readings: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    preprocess: Callable[[Sequences], Sequences] = lambda signal: signal,
    sizes: DataFrame | None = None,
) -> Sequences:
    """Join readings and quotes on keys and timestamp, and add ``row_idx`` and ``price_change``.

    The change is computed between consecutive joined rows, so it skips unmatched quotes.
    ``preprocess`` is applied to the whole ordered signal before the join. ``sizes`` optionally
    gives the combined ``group_sizes`` of both feeds; it saves a scan and only affects the plan.
    """
    signal_keys = readings.select(*keys)
    price_keys = quotes.select(*keys)
    if signal_keys.dtypes != price_keys.dtypes:
        raise TypeError(
            f"The feeds' keys differ: {signal_keys.dtypes} and {price_keys.dtypes}."
        )
    size_source = signal_keys.union(price_keys) if sizes is None else sizes
    signal = clean_signal(Groups.of(readings, keys, size_source))
    prices = dated(quotes).withColumn("price", nan_to_null("price"))
    return (
        Sequences.matched(signal, prices, "ts", ("reading_id", "quote_id"), preprocess)
        .with_running(row_idx=position(), previous_price=previous(F.col("price")))
        .with_columns(price_change=difference(F.col("price"), F.col("previous_price")))
    )


def build_feature_pairs(
    readings: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    sizes: DataFrame | None = None,
) -> Sequences:
    """Return all joined pairs with their features and target, including incomplete ones.

    Lags are computed before the join, so they include readings with no matching quote.
    """
    pairs = join_prices(readings, quotes, keys, lag_signal, sizes)
    return pairs.with_columns(**derived_features())


def drop_incomplete(pairs: Sequences) -> Sequences:
    """Drop pairs with a null in any required column. ``row_idx`` is not renumbered."""
    return pairs.where(_is_complete(pairs))


def incomplete_rows(pairs: Sequences) -> Sequences:
    """Return the pairs that :func:`drop_incomplete` drops, listing their ``null_columns``."""
    null_columns = matching_column_names(F.isnull, _required_columns(pairs))
    return pairs.where(~_is_complete(pairs)).with_columns(null_columns=null_columns)


def build_features(
    readings: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    sizes: DataFrame | None = None,
) -> Sequences:
    """Return the clean feature table. With ``keys=()`` the feeds are treated as one series."""
    return drop_incomplete(build_feature_pairs(readings, quotes, keys, sizes))


def latest_readings(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest five non-null and latest five null readings of each series.

    These determine its last five filled values. This can be applied incrementally: running it
    on a previous result plus new readings is equivalent to running it on the full history.
    """
    value = nan_to_null("data_value")
    flagged = dated(readings).select(
        *keys,
        "reading_id",
        "ts",
        value.alias("data_value"),
        value.isNull().alias("missing"),
    )
    newest_first = [F.desc("ts"), F.desc("reading_id")]
    return top_rows(flagged, [*keys, "missing"], newest_first, len(LAG_COLUMNS)).drop(
        "missing", "rank"
    )


def next_step_features(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the base features for the next row of each series, with an ``as_of`` timestamp.

    A series is omitted unless its last five filled values are all present and finite.
    """
    recent = order_signal(Groups.bounded(latest_readings(readings, keys), keys))
    # The last row's value becomes the next row's first lag.
    last_rows = (
        recent.with_running(position=position(), n_rows=group_size())
        .with_filled_lags("data_value", LAG_COLUMNS, backfill=True)
        .where((F.col("position") == F.col("n_rows") - 1) & all_finite(LAG_COLUMNS))
    )
    derived = {
        name: expr for name, expr in derived_features().items() if name in BASE_FEATURES
    }
    return last_rows.with_columns(as_of=F.col("ts"), **derived).select(
        "as_of", *BASE_FEATURES
    )


def _required_columns(pairs: Sequences) -> list[str]:
    return [
        *MEASURE_COLUMNS,
        *(name for name in EXTRAS_COLUMN_BY_FEED.values() if name in pairs.columns),
    ]


def _is_complete(pairs: Sequences) -> Column:
    return reduce(operator.and_, map(F.isnotnull, _required_columns(pairs)))


def _fill_source() -> Column:
    return (
        F.when(F.col("data_value").isNotNull(), "observed")
        .when(F.col("forward_value").isNotNull(), "forward")
        .when(F.col("value").isNotNull(), "backward")
        .otherwise("none")
    )
