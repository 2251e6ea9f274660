"""DuckDB reference queries for the archived metrics jobs."""

from lagwood.plans.shared_sql import is_json_object

_METRICS_CTES = f"""
files AS (SELECT *, {is_json_object("content")} AS readable FROM metric_files),
members AS (
    SELECT file_id, key, type, value,
        CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (value ->> '$')::DOUBLE END AS number
    FROM files, json_each(if(readable, content, '{{}}'))
    QUALIFY id = max(id) OVER (PARTITION BY file_id, key)
),
metrics AS (
    SELECT file_id, archive_id, feature_set, if(readable, 'ok', 'malformed') AS status,
        min(number) FILTER (key = 'mse' AND isfinite(number)) AS mse,
        min(number) FILTER (key = 'r2' AND isfinite(number)) AS r2,
        min(try_cast(value AS BIGINT)) FILTER (key = 'n_samples' AND type LIKE '%BIGINT')
            AS n_samples,
        first(value ->> '$[*]') FILTER (key = 'features' AND type = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))) AS features,
        min(try_cast(value AS BOOLEAN)) FILTER (key = 'target_transform' AND type = 'BOOLEAN')
            AS target_transform
    FROM files LEFT JOIN members USING (file_id) GROUP BY file_id, archive_id, feature_set, status
)"""

METRICS_JSON_READ = f"WITH {_METRICS_CTES} SELECT * FROM metrics"

METRICS_REVIEW = f"""
WITH {_METRICS_CTES}
SELECT archive_id, coalesce(b.status, 'absent') AS base_status,
    coalesce(e.status, 'absent') AS extended_status, b.mse AS base_mse, b.r2 AS base_r2,
    e.mse AS extended_mse, e.r2 AS extended_r2, b.mse - e.mse AS mse_gain
FROM (FROM metrics WHERE feature_set = 'base') AS b
FULL JOIN (FROM metrics WHERE feature_set = 'extended') AS e USING (archive_id)"""
