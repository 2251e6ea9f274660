"""DuckDB SQL equivalents of the feature engineering jobs."""

from lagwood.plans.shared_sql import (
    CLEAN_CTES,
    EXTENDED_COLUMNS,
    LAG_COLUMNS,
    MEASURE_COLUMNS,
    PAIR_CTES,
    SIGNAL_CTES,
    nan_to_null,
)

_FILL_SOURCE_EXPR = """
    CASE WHEN data_value IS NOT NULL THEN 'observed'
         WHEN forward_value IS NOT NULL THEN 'forward'
         WHEN backward_value IS NOT NULL THEN 'backward' ELSE 'none' END"""

FEATURE_TABLE = f"WITH {CLEAN_CTES} SELECT * FROM clean"

GAP_FILL = f"""
WITH {CLEAN_CTES}
SELECT reading_id, series_id, ts, forward_value, backward_value, value, {_FILL_SOURCE_EXPR} AS source
FROM filled"""

SIGNAL_GAPS = f"""
WITH {CLEAN_CTES},
stretches AS (
    SELECT *, count(data_value) OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS stretch
    FROM filled
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, series_id,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
    min({_FILL_SOURCE_EXPR}) AS source, min(value) AS fill_value
FROM stretches WHERE data_value IS NULL GROUP BY series_id, stretch"""

LAG_FEATURES = f"""
WITH {CLEAN_CTES}
SELECT reading_id, series_id, ts, value, {LAG_COLUMNS}, change_prev, pct_change FROM featured"""

ROLLING_STATS = f"""
WITH {CLEAN_CTES} SELECT reading_id, series_id, ts, rolling_mean, rolling_std FROM featured"""

ALIGN_SERIES = f"""
WITH {CLEAN_CTES}
SELECT series_id, row_idx, ts, reading_id, quote_id, data_value, price, price_change FROM pairs"""

DROPPED_ROWS = f"""
WITH {CLEAN_CTES}
SELECT series_id, row_idx, ts, reading_id, quote_id,
    list_filter(string_split('{MEASURE_COLUMNS}', ', '), lambda name, i: [{MEASURE_COLUMNS}][i] IS NULL)
        AS null_columns
FROM pairs ANTI JOIN clean USING (series_id, row_idx)"""

LONG_SERIES_FEATURES = f"""
WITH readings AS (
    SELECT 0 AS series_id, event_id, ts, {nan_to_null("value")} AS data_value,
        row_number() OVER (ORDER BY ts, event_id, {nan_to_null("value")} NULLS LAST) - 1 AS reading_id
    FROM events WHERE ts IS NOT NULL
), {SIGNAL_CTES}
SELECT reading_id AS position, event_id, ts, value, {EXTENDED_COLUMNS} FROM featured"""

DAILY_ORDER_FEATURES = f"""
WITH readings AS (
    SELECT 0 AS series_id, 0 AS reading_id, l_shipdate::DATE::TIMESTAMP AS ts,
        avg(l_quantity) FILTER (isfinite(l_quantity)) AS data_value
    FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY ts
),
quotes AS (
    SELECT 0 AS series_id, 0 AS quote_id, o_orderdate::DATE::TIMESTAMP AS ts,
        avg(o_totalprice) FILTER (isfinite(o_totalprice)) / 1000 AS price
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY ts
), {SIGNAL_CTES}, {PAIR_CTES}
SELECT * EXCLUDE (series_id) FROM clean"""
