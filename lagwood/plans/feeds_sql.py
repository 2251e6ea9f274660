"""DuckDB SQL equivalents of the feed validation and incremental update jobs."""

from lagwood.plans.shared_sql import CLEAN_CTES

_FEED_LINES_CTES = f"""{CLEAN_CTES},
lines AS (
    SELECT 'signal' AS feed, reading_id AS line_id, series_id, date_text, ts,
        data_value AS value, received_at
    FROM all_readings
    UNION ALL
    SELECT 'price', quote_id, series_id, date_text, ts, price, received_at FROM all_quotes
)"""

FEED_DATE_VALIDATION = f"""
WITH {_FEED_LINES_CTES}
SELECT feed, series_id, count(*) AS n_rows,
    count(*) FILTER (coalesce(trim(date_text, ' '), '') = '') AS n_missing,
    count(*) FILTER (ts IS NULL AND trim(date_text, ' ') <> '') AS n_bad,
    count(DISTINCT ts) AS n_dates, count(ts) - count(DISTINCT ts) AS n_repeats,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM lines GROUP BY feed, series_id"""

TIME_SORT = f"""
WITH {_FEED_LINES_CTES}
SELECT feed, line_id, series_id,
    row_number() OVER (PARTITION BY feed, series_id ORDER BY ts NULLS LAST, line_id) - 1
        AS position,
    ts, value
FROM lines"""

ALIGNMENT_COVERAGE = f"""
WITH {CLEAN_CTES}
SELECT series_id, count(j * k) AS n_shared, count(*) FILTER (k IS NULL) AS n_signal_only,
    count(*) FILTER (j IS NULL) AS n_price_only, coalesce(sum(j * k), 0)::BIGINT AS n_pairs,
    min(ts) FILTER (j * k > 0) AS first_shared, max(ts) FILTER (j * k > 0) AS last_shared
FROM (SELECT series_id, ts, count(*) AS j FROM readings GROUP BY ALL)
FULL JOIN (SELECT series_id, ts, count(*) AS k FROM quotes GROUP BY ALL) USING (series_id, ts)
GROUP BY series_id"""

SERIES_UPSERT = f"""
WITH {CLEAN_CTES}
SELECT series_id, ts, reading_id, data_value, quote_id, price
FROM (FROM readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY series_id, ts))
FULL JOIN (FROM quotes QUALIFY quote_id = max(quote_id) OVER (PARTITION BY series_id, ts))
USING (series_id, ts)"""

FEATURE_TABLE_REFRESH = f"""
WITH {_FEED_LINES_CTES}
SELECT *, series_id IN (
    SELECT series_id FROM lines WHERE ts IS NOT NULL AND received_at >= TIMESTAMP '2023-12-01'
) AS refreshed
FROM clean"""
