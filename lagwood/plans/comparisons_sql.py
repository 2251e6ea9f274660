"""DuckDB reference query for the naive baseline metrics."""

from lagwood.plans.shared_sql import ERROR_METRIC_EXPRS, SAMPLES_CTES

BASELINE_METRICS = f"""
WITH {SAMPLES_CTES},
guesses AS (
    SELECT series_id, split, price_change AS actual, 0::DOUBLE AS zero,
        avg(price_change) FILTER (split = 'train') OVER (PARTITION BY series_id) AS train_mean,
        lag(price_change) OVER (PARTITION BY series_id ORDER BY row_idx) AS previous
    FROM samples WHERE isfinite(price_change)
)
SELECT series_id, baseline, count(*) AS n_test, {ERROR_METRIC_EXPRS}
FROM guesses UNPIVOT (predicted FOR baseline IN (zero, train_mean, previous))
WHERE split = 'test' GROUP BY series_id, baseline"""
