"""DuckDB SQL equivalents of the jobs that prepare model input."""

from lagwood.plans.shared_sql import (
    BASE_COLUMNS,
    EXTENDED_COLUMNS,
    SAMPLES_CTES,
    all_finite,
)


def _scaler_fit_sql(feature_set: str, features: str) -> str:
    return f"""
    SELECT '{feature_set}' AS feature_set, feature,
        (list_position(string_split('{features}', ', '), feature) - 1)::INT AS position,
        count(*) AS n, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (FROM samples WHERE split = 'train' AND {all_finite(f"{features}, price_change")})
    UNPIVOT (x FOR feature IN ({features})) GROUP BY feature"""


def _scaled_feature_sql(feature: str) -> str:
    return f"(SELECT ({feature} - mean) / scale FROM scaler WHERE feature = '{feature}') AS scaled_{feature}"


CHRONOLOGICAL_SPLIT = (
    f"WITH {SAMPLES_CTES} SELECT series_id, row_idx, ts, position, split FROM samples"
)

SCALER_FIT = f"WITH {SAMPLES_CTES} {_scaler_fit_sql('base', BASE_COLUMNS)} UNION ALL {_scaler_fit_sql('extended', EXTENDED_COLUMNS)}"

TRAINING_MATRIX = f"""
WITH {SAMPLES_CTES}, scaler AS ({_scaler_fit_sql("base", BASE_COLUMNS)})
SELECT series_id, row_idx, split,
    {_scaled_feature_sql("lag_1")}, {_scaled_feature_sql("change_prev")}, {_scaled_feature_sql("rolling_mean")},
    price_change, sign(price_change) * ln(1 + abs(price_change)) AS label
FROM samples WHERE {all_finite(f"{BASE_COLUMNS}, price_change")}"""

ASSEMBLE_FEATURES = f"""
WITH {SAMPLES_CTES}
SELECT series_id, row_idx, split, [{BASE_COLUMNS}] AS features, price_change
FROM samples WHERE {all_finite(f"{BASE_COLUMNS}, price_change")}"""
