"""Shared DuckDB CTEs and SQL expressions used to build the ``*_sql`` modules.

These are simple reference implementations that use one window partition per series and share no
logic with the Spark operators.
"""

BASE_COLUMNS = "lag_1, change_prev, rolling_mean"
LAG_COLUMNS = "lag_1, lag_2, lag_3, lag_4, lag_5"
EXTENDED_COLUMNS = f"{LAG_COLUMNS}, change_prev, pct_change, rolling_mean, rolling_std"
MEASURE_COLUMNS = f"value, {EXTENDED_COLUMNS}, price, price_change"


def nan_to_null(expr: str) -> str:
    """Return an expression that converts NaN to null."""
    return f"if(isnan({expr}), NULL, {expr})"


def all_finite(columns: str) -> str:
    """Return a predicate that checks that all of the comma-separated columns are finite."""
    return " AND ".join(f"isfinite({name})" for name in columns.split(", "))


def parse_feed_time(expr: str) -> str:
    """Return an expression that strictly parses a feed's date string, or is null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match(trim({expr}, ' '), '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                  AND NOT starts_with(trim({expr}, ' '), '0000')
             THEN try_strptime(trim({expr}, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"""


# Defines all_readings and all_quotes, plus readings and quotes (rows with a valid timestamp).
FEEDS_CTES = f"""
all_readings AS (
    SELECT * REPLACE ({nan_to_null("data_value")} AS data_value), {parse_feed_time("date_text")} AS ts
    FROM signal_readings
),
all_quotes AS (
    SELECT * REPLACE ({nan_to_null("price")} AS price), {parse_feed_time("date_text")} AS ts
    FROM price_quotes
),
readings AS (SELECT * FROM all_readings WHERE ts IS NOT NULL),
quotes AS (SELECT * FROM all_quotes WHERE ts IS NOT NULL)"""

# Defines filled and featured. Requires readings.
SIGNAL_CTES = f"""
carried AS (
    SELECT *,
        last_value(data_value IGNORE NULLS) OVER (
            PARTITION BY series_id ORDER BY ts, reading_id) AS forward_value,
        last_value(data_value IGNORE NULLS) OVER (
            PARTITION BY series_id ORDER BY ts DESC, reading_id DESC) AS backward_value
    FROM readings
),
filled AS (SELECT *, coalesce(forward_value, backward_value) AS value FROM carried),
lagged AS (
    SELECT *, {", ".join(f"lag(value, {k}) OVER w AS lag_{k}" for k in range(1, 6))}
    FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id)
),
featured AS (
    SELECT *,
        {nan_to_null("lag_1 - lag_2")} AS change_prev,
        {nan_to_null("value / if(lag_1 = 0, 0, lag_1) - 1")} AS pct_change,
        CASE WHEN {all_finite(LAG_COLUMNS)} THEN (lag_1 + lag_2 + lag_3 + lag_4 + lag_5) / 5
        END AS rolling_mean,
        CASE WHEN {all_finite(LAG_COLUMNS)} THEN list_aggregate([{LAG_COLUMNS}], 'stddev_samp') END AS rolling_std
    FROM lagged
)"""

# Defines pairs and clean. Requires featured and quotes.
PAIR_CTES = f"""
pairs AS (
    SELECT series_id, row_number() OVER w - 1 AS row_idx, ts, reading_id, quote_id, data_value,
        value, {EXTENDED_COLUMNS}, price, {nan_to_null("price - lag(price) OVER w")} AS price_change
    FROM featured JOIN quotes USING (series_id, ts)
    WINDOW w AS (PARTITION BY series_id ORDER BY ts, reading_id, quote_id)
),
clean AS (
    SELECT series_id, row_idx, ts, {MEASURE_COLUMNS} FROM pairs
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in MEASURE_COLUMNS.split(", "))}
)"""

CLEAN_CTES = f"{FEEDS_CTES}, {SIGNAL_CTES}, {PAIR_CTES}"

# Extends CLEAN_CTES with samples: the clean rows labeled with their train/test split.
SAMPLES_CTES = f"""{CLEAN_CTES},
samples AS (
    SELECT *, if(position < n_rows * 4 // 5, 'train', 'test') AS split
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY row_idx) - 1 AS position,
            count(*) OVER (PARTITION BY series_id) AS n_rows
        FROM clean
    )
)"""

# Defines usable: deduplicated holdout predictions with finite values, and their residuals.
USABLE_PREDICTIONS_CTE = f"""
usable AS (
    SELECT DISTINCT *, actual - predicted AS residual
    FROM holdout_predictions WHERE {all_finite("actual, predicted")}
)"""

# Aggregates over the columns actual and predicted.
ERROR_METRIC_EXPRS = """
    avg((actual - predicted) ** 2) AS mse,
    sqrt(avg((actual - predicted) ** 2)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL
         WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
         ELSE 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r2"""

DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def pearson(x: str, y: str) -> str:
    """Return an aggregate for the Pearson correlation over rows where both columns are finite."""
    finite_filter = f"FILTER ({all_finite(f'{x}, {y}')})"
    return f"""
        CASE WHEN min({x}) {finite_filter} < max({x}) {finite_filter} AND min({y}) {finite_filter} < max({y}) {finite_filter}
             THEN corr({x}, {y}) {finite_filter} END"""


def is_json_object(expr: str) -> str:
    """Return a predicate for a single JSON object. Rejects trailing commas, which DuckDB allows."""
    return rf"""
        CASE WHEN json_valid({expr})
             THEN json_type({expr}) = 'OBJECT' AND NOT regexp_matches(
                 regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]')
             ELSE false END"""


def histogram(source: str, key: str, column: str, bins: int) -> str:
    """Return a query for each group's equal-width histogram of the finite ``column`` values."""
    return f"""
    SELECT * FROM (
        WITH points AS (SELECT {key}, {column} AS x FROM {source} WHERE isfinite({column})),
        axes AS (
            SELECT {key}, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
                max(x) + if(min(x) = max(x), 0.5, 0) AS b
            FROM points GROUP BY ALL
        ),
        counts AS (
            SELECT {key}, least({bins - 1}, floor((x - a) / (b - a) * {bins})) AS bin, count(*) AS n
            FROM points JOIN axes USING ({key}) GROUP BY ALL
        )
        SELECT {key}, bin::INT AS bin, a + bin * (b - a) / {bins} AS lo,
            a + (bin + 1) * (b - a) / {bins} AS hi, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range({bins})) AS bin FROM axes) LEFT JOIN counts USING ({key}, bin)
    )"""


def density(source: str, key: str, column: str, bins: int) -> str:
    """Return a query for each group's Gaussian KDE, evaluating every kernel at every grid point."""
    return f"""
    SELECT * FROM (
        WITH points AS (SELECT {key}, {column} AS y FROM {source} WHERE isfinite({column})),
        axes AS (
            SELECT {key}, count(*) AS n, min(y) AS a, max(y) AS b,
                stddev_samp(y) * pow(count(*), -0.2) AS h
            FROM points GROUP BY ALL HAVING a < b
        ),
        grid AS (
            SELECT *, a + grid_idx * (b - a) / 199 AS x
            FROM (SELECT *, unnest(range(200))::INT AS grid_idx FROM axes)
        )
        SELECT {key}, grid_idx, x, h AS bandwidth,
            avg(exp(-pow((x - y) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density,
            density * n * (b - a) / {bins} AS scaled
        FROM grid JOIN points USING ({key}) GROUP BY {key}, grid_idx, x, h, n, a, b
    )"""
