"""DuckDB SQL equivalents of the model serving jobs."""

from lagwood.plans.shared_sql import (
    BASE_COLUMNS,
    CLEAN_CTES,
    DECIMAL_PATTERN,
    ERROR_METRIC_EXPRS,
    EXTENDED_COLUMNS,
    SAMPLES_CTES,
    all_finite,
    is_json_object,
)

_REQUEST_FIELDS = ("data_lag1", "data_change_prev_day", "data_rolling_mean")

# Defines the requests CTE: deduplicated requests with three numeric fields and a validation error.
REQUESTS_CTES = f"""
bodies AS (SELECT DISTINCT *, {is_json_object("payload")} AS readable FROM score_requests),
members AS (
    SELECT request_id, key, last(trim(value ->> '$', ' ') ORDER BY id) AS text
    FROM bodies, json_each(if(readable, payload, '{{}}')) GROUP BY request_id, key
),
numbers AS (
    SELECT request_id,
        {", ".join(f"min(number) FILTER (key = '{name}') AS {name}" for name in _REQUEST_FIELDS)}
    FROM (SELECT *, try_cast(text AS DOUBLE) AS number FROM members)
    WHERE regexp_full_match(text, '{DECIMAL_PATTERN}') AND isfinite(number) GROUP BY request_id
),
requests AS (
    SELECT request_id, received_at, {", ".join(_REQUEST_FIELDS)},
        if(readable, 'invalid:' || nullif(concat_ws(',',
            {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in _REQUEST_FIELDS)}), ''),
            'malformed') AS error
    FROM bodies LEFT JOIN numbers USING (request_id)
)"""

_SCALERS_CTE = """
scalers AS (
    SELECT model_name, generate_subscripts(inputs, 1) AS slot, unnest(inputs, recursive := true)
    FROM stored_models
)"""

# Requires a cases CTE (case_id, model_name and the raw feature map x).
# Defines walks (tree traversals) and answers (forest predictions).
_SCORING_CTES = f"""{_SCALERS_CTE},
splits AS MATERIALIZED (FROM forest_nodes JOIN scalers USING (model_name, feature)),
walks AS (
    SELECT case_id, model_name, x, tree_no, node_no, 0 AS step
    FROM cases JOIN forest_nodes USING (model_name) WHERE node_no = 0
    UNION ALL
    SELECT case_id, model_name, x, tree_no,
        if((x[feature] - mean) / scale <= threshold, left_no, right_no), step + 1
    FROM walks JOIN splits USING (model_name, tree_no, node_no) WHERE threshold IS NOT NULL
),
leaves AS (
    SELECT case_id, model_name, tree_no, arg_max(node_value, step) AS node_value
    FROM walks JOIN forest_nodes USING (model_name, tree_no, node_no) GROUP BY ALL
),
answers AS (
    SELECT case_id, model_name, avg(node_value) AS m,
        if(target_transform, sign(m) * (exp(abs(m)) - 1), m) AS predicted,
        round_even(predicted * 10000, 0) / 10000 AS predicted_price_change
    FROM leaves JOIN stored_models USING (model_name) GROUP BY case_id, model_name, target_transform
)"""


def _feature_map_sql(feature_names: str, value_exprs: str | None = None) -> str:
    return f"map(string_split('{feature_names}', ', '), [{value_exprs or feature_names}]) AS x"


def responses(model_name: str) -> str:
    """Build the CTEs that define ``responses``, with one row per distinct request.

    ``model_name`` is a SQL expression that selects the scoring model.
    """
    return f"""{REQUESTS_CTES},
    routed AS (SELECT *, request_id AS case_id, {model_name} AS model_name FROM requests),
    cases AS (SELECT *, {_feature_map_sql(BASE_COLUMNS, ", ".join(_REQUEST_FIELDS))} FROM routed WHERE error IS NULL),
    {_SCORING_CTES},
    responses AS (
        SELECT request_id, model_name, if(error IS NULL, 'scored', 'rejected') AS status,
            coalesce(error, 'Prediction successful') AS message, m AS raw_prediction,
            predicted_price_change
        FROM routed LEFT JOIN answers USING (case_id, model_name)
    )"""


VALIDATE_REQUESTS = f"""
WITH {REQUESTS_CTES}
SELECT requests.* EXCLUDE (received_at) FROM score_requests JOIN requests USING (request_id)"""

SCORE_BATCH = f"""
WITH RECURSIVE {responses("'base'")}
SELECT responses.* EXCLUDE (model_name) FROM score_requests JOIN responses USING (request_id)"""

REQUEST_DRIFT = f"""
WITH {REQUESTS_CTES}, {_SCALERS_CTE},
deviations AS (
    SELECT day, feature, (x - mean) / scale AS z
    FROM (
        SELECT received_at::DATE AS day, unnest(string_split('{BASE_COLUMNS}', ', ')) AS feature,
            unnest([{", ".join(_REQUEST_FIELDS)}]) AS x
        FROM requests WHERE error IS NULL
    ) JOIN scalers USING (feature) WHERE model_name = 'base'
)
SELECT day, feature, count(*) AS n, avg(z) AS mean_z, stddev_pop(z) AS std_z,
    count(*) FILTER (abs(z) > 3) AS n_far
FROM deviations GROUP BY day, feature"""

NEXT_CHANGE_FORECAST = f"""
WITH RECURSIVE {CLEAN_CTES},
upcoming AS (
    SELECT series_id, as_of, v[1] AS lag_1, v[1] - v[2] AS change_prev,
        (v[1] + v[2] + v[3] + v[4] + v[5]) / 5 AS rolling_mean
    FROM (
        SELECT series_id, max(ts) AS as_of, list(value ORDER BY ts DESC, reading_id DESC) AS v
        FROM filled GROUP BY series_id
    ) WHERE {all_finite("v[1], v[2], v[3], v[4], v[5]")}
),
cases AS (SELECT series_id AS case_id, 'base' AS model_name, {_feature_map_sql(BASE_COLUMNS)} FROM upcoming),
{_SCORING_CTES}
SELECT upcoming.*, predicted_price_change FROM upcoming JOIN answers ON case_id = series_id"""

PREDICTION_TABLE = f"""
WITH RECURSIVE {SAMPLES_CTES},
cases AS (
    SELECT *, row_number() OVER (ORDER BY series_id, row_idx) AS case_id, 'base' AS model_name,
        {_feature_map_sql(BASE_COLUMNS)}
    FROM samples WHERE split = 'test' AND {all_finite(f"{BASE_COLUMNS}, price_change")}
), {_SCORING_CTES}
SELECT series_id, row_idx, ts, {BASE_COLUMNS}, price_change AS actual, predicted,
    price_change - predicted AS residual
FROM cases JOIN answers USING (case_id, model_name)"""

STORED_MODEL_BACKTEST = f"""
WITH RECURSIVE {SAMPLES_CTES},
cases AS (
    FROM (
        SELECT series_id, price_change AS actual, {_feature_map_sql(EXTENDED_COLUMNS)},
            row_number() OVER (ORDER BY series_id, row_idx) AS case_id
        FROM samples WHERE split = 'test' AND isfinite(price_change)
    ) JOIN stored_models ON list_bool_and(list_transform(inputs, lambda i: isfinite(x[i.feature])))
), {_SCORING_CTES}
SELECT model_name, series_id, count(*) AS n_test, {ERROR_METRIC_EXPRS}
FROM cases JOIN answers USING (case_id, model_name) GROUP BY model_name, series_id"""

FEATURE_IMPORTANCE = f"""
WITH {_SCALERS_CTE},
gains AS (
    SELECT p.model_name, p.tree_no, p.feature,
        p.n_rows * p.impurity - l.n_rows * l.impurity - r.n_rows * r.impurity AS gain,
        sum(gain) OVER (PARTITION BY p.model_name, p.tree_no) AS tree_gain
    FROM forest_nodes AS p
    JOIN forest_nodes AS l
        ON (l.model_name, l.tree_no, l.node_no) = (p.model_name, p.tree_no, p.left_no)
    JOIN forest_nodes AS r
        ON (r.model_name, r.tree_no, r.node_no) = (p.model_name, p.tree_no, p.right_no)
    WHERE p.feature IS NOT NULL QUALIFY tree_gain > 0
),
shares AS (
    SELECT model_name, feature, sum(gain / tree_gain / n_trees) AS share
    FROM (SELECT *, count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS n_trees FROM gains)
    GROUP BY model_name, feature
)
SELECT model_name, feature, coalesce(share, 0) AS importance,
    (row_number() OVER (PARTITION BY model_name ORDER BY importance DESC, slot))::INT AS rank
FROM scalers LEFT JOIN shares USING (model_name, feature)"""

MODEL_SAVE_LOAD = f"""
WITH RECURSIVE cases AS (
    SELECT 0 AS case_id, model_name, list_transform(inputs, lambda i: i.feature) AS features,
        target_transform, map(features, list_transform(inputs, lambda i: 1::DOUBLE)) AS x
    FROM stored_models
), {_SCORING_CTES},
levels AS (
    SELECT model_name, tree_no, node_no, 0 AS depth FROM forest_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_name, tree_no, unnest([left_no, right_no]), depth + 1
    FROM levels JOIN forest_nodes USING (model_name, tree_no, node_no)
),
shapes AS (
    SELECT model_name, tree_no, count(*) AS n_nodes,
        count(*) - count(coalesce(left_no, right_no)) AS n_leaves, max(depth) AS depth
    FROM forest_nodes LEFT JOIN levels USING (model_name, tree_no, node_no) GROUP BY ALL
)
SELECT shapes.*, features, target_transform, node_value AS probe_value
FROM shapes LEFT JOIN leaves USING (model_name, tree_no) JOIN cases USING (model_name)"""
