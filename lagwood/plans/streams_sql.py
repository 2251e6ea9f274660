"""DuckDB reference queries for each streaming job's output after processing its entire log."""

from lagwood.plans.serving_sql import NEXT_CHANGE_FORECAST, REQUESTS_CTES, responses
from lagwood.plans.shared_sql import (
    ERROR_METRIC_EXPRS,
    FEEDS_CTES,
    USABLE_PREDICTIONS_CTE,
    nan_to_null,
)

SCORE_STREAM = f"""
WITH RECURSIVE {responses("'base'")}
SELECT request_id, received_at, status, message, raw_prediction, predicted_price_change
FROM score_requests JOIN responses USING (request_id)"""

SCORE_STREAM_MODEL_SWAP = f"""
WITH RECURSIVE {responses("if(received_at < TIMESTAMP '2023-11-15', 'base', 'base_raw')")}
SELECT * EXCLUDE (raw_prediction) FROM responses"""

SIGNAL_FEATURES_STREAM = f"""
WITH {FEEDS_CTES},
arrived AS (
    SELECT *, coalesce(ts < max(ts) OVER (
        PARTITION BY series_id ORDER BY received_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), false) AS late
    FROM readings
),
on_time AS (
    SELECT *, last_value(data_value IGNORE NULLS) OVER (
        PARTITION BY series_id ORDER BY ts, received_at, reading_id) AS value
    FROM arrived WHERE NOT late
),
features AS (
    SELECT reading_id, value, lag(value) OVER w AS lag_1,
        {nan_to_null("lag(value) OVER w - lag(value, 2) OVER w")} AS change_prev,
        CASE WHEN count(*) FILTER (isfinite(value)) OVER five = 5
             THEN avg(value) FILTER (isfinite(value)) OVER five END AS rolling_mean
    FROM on_time
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, received_at, reading_id),
        five AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT reading_id, series_id, ts, late, value, lag_1, change_prev, rolling_mean
FROM arrived LEFT JOIN features USING (reading_id)"""

ALIGN_SERIES_STREAM = f"""
WITH {FEEDS_CTES}
SELECT reading_id, quote_id, series_id, ts, data_value, price,
    greatest(readings.received_at, quotes.received_at) AS complete_at
FROM readings JOIN quotes USING (series_id, ts)"""

FORECAST_STREAM = NEXT_CHANGE_FORECAST

RUNNING_METRICS_STREAM = f"""
WITH {USABLE_PREDICTIONS_CTE}
SELECT run_id, count(*) AS n, avg(residual) AS mean_residual, {ERROR_METRIC_EXPRS}
FROM usable GROUP BY run_id"""

REQUEST_OUTCOMES_STREAM = f"""
WITH {REQUESTS_CTES}
SELECT date_trunc('hour', received_at) AS hour, coalesce(error, 'valid') AS outcome, count(*) AS n
FROM requests GROUP BY ALL"""
