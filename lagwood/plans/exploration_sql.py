"""DuckDB SQL equivalents of the exploration jobs."""

from lagwood.plans.shared_sql import (
    CLEAN_CTES,
    EXTENDED_COLUMNS,
    SAMPLES_CTES,
    density,
    all_finite,
    histogram,
    pearson,
)

_FEATURE_AND_TARGET_COLUMNS = f"{EXTENDED_COLUMNS}, price_change"

_UNPIVOT_CTES = f"""{CLEAN_CTES},
cells AS (FROM clean UNPIVOT (x FOR name IN ({_FEATURE_AND_TARGET_COLUMNS}))),
cell_pairs AS (
    SELECT series_id, a.name AS col_a, b.name AS col_b, a.x AS x, b.x AS y
    FROM cells AS a JOIN cells AS b USING (series_id, row_idx)
),
scatter AS (
    SELECT series_id, row_idx, feature, x, price_change AS target
    FROM clean UNPIVOT (x FOR feature IN ({EXTENDED_COLUMNS}))
)"""

EXPLORATION_REPORT = f"""
WITH {CLEAN_CTES}
SELECT series_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    {pearson("price_change", "change_prev")} AS corr_target_change,
    {pearson("price_change", "pct_change")} AS corr_target_pct,
    {pearson("change_prev", "pct_change")} AS corr_change_pct
FROM clean GROUP BY series_id"""

TABLE_SHAPE = f"WITH {CLEAN_CTES} SELECT count(*) AS n_rows, 15 AS n_columns FROM clean"

FEATURE_HEAD = f"WITH {SAMPLES_CTES} SELECT * EXCLUDE (position, split) FROM samples WHERE position < 5"

CORRELATION_MATRIX = f"""
WITH {_UNPIVOT_CTES}
SELECT series_id, col_a, col_b, count(*) FILTER ({all_finite("x, y")}) AS n, {pearson("x", "y")} AS corr
FROM cell_pairs GROUP BY series_id, col_a, col_b"""

POOLED_CORRELATION_MATRIX = f"""
WITH {_UNPIVOT_CTES}
SELECT col_a, col_b, count(*) FILTER ({all_finite("x, y")}) AS n, {pearson("x", "y")} AS corr
FROM cell_pairs GROUP BY col_a, col_b"""

TARGET_HISTOGRAM = (
    f"WITH {CLEAN_CTES} {histogram('clean', 'series_id', 'price_change', 80)}"
)

TARGET_DENSITY = (
    f"WITH {CLEAN_CTES} {density('clean', 'series_id', 'price_change', 80)}"
)

SERIES_OVERLAY = f"""
WITH {CLEAN_CTES}
SELECT series_id, row_idx, 'signal' AS line, ts, value FROM clean
UNION ALL SELECT series_id, row_idx, 'price', ts, price FROM clean"""

FEATURE_TARGET_PAIRS = f"WITH {_UNPIVOT_CTES} SELECT * FROM scatter"


def _bin_index_sql(column: str) -> str:
    min_expr = f"min({column}) OVER w"
    max_expr = f"max({column}) OVER w"
    return f"if({min_expr} = {max_expr}, 25, floor(({column} - {min_expr}) / ({max_expr} - {min_expr}) * 50))"


FEATURE_TARGET_GRID = f"""
WITH {_UNPIVOT_CTES}
SELECT feature, x_bin, target_bin, count(*) AS n, avg(x) AS mean_x, avg(target) AS mean_target
FROM (
    SELECT *, least(49, {_bin_index_sql("x")})::INT AS x_bin, least(49, {_bin_index_sql("target")})::INT AS target_bin
    FROM scatter WHERE {all_finite("x, target")} WINDOW w AS (PARTITION BY feature)
)
GROUP BY feature, x_bin, target_bin"""

SIGNAL_EFFECT = f"""
WITH {CLEAN_CTES}
SELECT series_id, count(*) AS n, regr_slope(price_change, change_prev) AS slope,
    regr_intercept(price_change, change_prev) AS intercept,
    {pearson("change_prev", "price_change")} AS r,
    CASE WHEN 1 - r * r >= 1e-12 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_stat
FROM clean WHERE {all_finite("change_prev, price_change")}
GROUP BY series_id HAVING n >= 3 AND min(change_prev) < max(change_prev)"""
